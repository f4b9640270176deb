"""tierline: bronze, silver and gold lakehouse pipelines written as Spark DataFrame jobs.

Layers:

* ``sources``   -- landing-line parsers, table readers and writers, clustered layout, JDBC.
* ``functions`` -- column expressions (masks, money, ratios, UTC time parsing, JSON).
* ``operators`` -- DataFrame -> DataFrame building blocks: data-quality rules, change
  capture (SCD1/SCD2), gold models, audit reports, history analytics, storage upkeep.
* ``streaming`` -- incremental file loading with saved progress and micro-batch
  change capture on Structured Streaming.
* ``plans``     -- the named jobs that compose the above over a folder of tables.
"""

__version__ = "0.1.0"
