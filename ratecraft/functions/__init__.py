"""Column expressions: line parsing, the hash split, UTC time buckets and formatting."""
