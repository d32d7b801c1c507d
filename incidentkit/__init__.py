"""incidentkit: Spark-native analytics for incident records.

Incident records are dated events with a location (state, city, address) and
casualty counts, delivered as raw reports that may repeat or be revised, plus
victim tables keyed by incident and a lookup of recognised states.

The package is organised as:

* ``sources``   -- declared schemas, Parquet reads, catalog tables and views
* ``functions`` -- column expressions (calendar keys, exact decimal ratios, text)
* ``operators`` -- generic DataFrame operators (distinct rows, null-aware
  anti-joins, fan-out weights, top-k per group, connected components)
* ``plans``     -- the analyses, as pure DataFrame -> DataFrame functions
* ``storage``   -- jobs that store, replace, compact and merge tables
* ``streaming`` -- Structured Streaming versions of the loading and panel jobs
* ``jobs``      -- one entry point per analysis taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
