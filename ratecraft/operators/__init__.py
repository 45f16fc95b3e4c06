"""DataFrame operators: splits, means, baselines, evaluation, factor models, profiles,
sketches, versioned tables and upload checks."""
