"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
