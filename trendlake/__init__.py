"""trendlake: a Spark pipeline for trending-video observations.

Landed CSV, JSON and API data become typed Silver tables; a data-quality gate
guards the build of region-partitioned Gold summaries; profiling, ranking and
streaming jobs run over the same tables. Every job is a DataFrame function made
of built-in Spark expressions.
"""

__version__ = "0.1.0"
