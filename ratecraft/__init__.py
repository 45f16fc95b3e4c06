"""ratecraft: rating analysis and prediction on Apache Spark.

The library ingests user-movie ratings (``::`` text files, typed tables, uploaded files
and a stream of rating events), splits them reproducibly into training and test sets,
decomposes each rating into global, user, movie and interaction effects, trains
mean-based and matrix-factorisation (ALS) predictors and scores them by RMSE.

Every operator takes and returns Spark DataFrames and never collects data to the driver;
only model fits and table writes run eagerly.

Subpackages:

* ``functions``  -- column expressions (line parsing, hash split, time buckets, formatting)
* ``sources``    -- reading and writing tables and text files
* ``operators``  -- DataFrame operators (splits, means, baselines, ALS, profiles, sketches)
* ``streaming``  -- Structured Streaming jobs over the rating event stream
* ``plans``      -- complete jobs over a data folder, one function per job
"""

from ratecraft.schema import ITEM, RATING, TS, USER

__all__ = ["USER", "ITEM", "RATING", "TS"]
