"""reelstat: movie-catalog analytics, word counting and visit counting on Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` operators
(``reelstat.operators``), scalar column helpers (``reelstat.functions``),
readers (``reelstat.sources``), ready-made jobs over a folder of tables
(``reelstat.plans``) and Structured Streaming jobs (``reelstat.streaming``).
Everything is expressed with Spark built-ins so Catalyst can prune columns,
push filters into the scan and combine aggregates map-side.
"""

__version__ = "0.1.0"
