"""Ready-made jobs: each takes ``(spark, folder)`` where ``folder`` holds the
application's tables as ``<name>.parquet``, and returns a DataFrame."""
