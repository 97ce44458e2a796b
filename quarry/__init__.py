"""quarry: distributed ingestion, data-quality and exploratory analysis of
incident records, written as composable PySpark DataFrame operators.

Layers:

* ``quarry.sources``   -- reading CSV exports and Parquet tables, saving tables.
* ``quarry.functions`` -- column expressions (text, dates, cell classes).
* ``quarry.operators`` -- schema-agnostic DataFrame -> DataFrame operators
  (cleaning, profiling, ranking, analysis, statistics, geography, typing).
* ``quarry.plans``     -- the incident jobs built from those operators.
* ``quarry.streaming`` -- Structured Streaming versions of the load jobs.
"""

__version__ = "0.1.0"
