"""inspectra: manufacturing quality-inspection analytics on Apache Spark.

The package turns raw change feeds of an inspection system (lots, usage
decisions, measurements, notifications, defect items, catalogs and
specifications) into a tested star schema and quality KPIs.  Everything is
expressed with the DataFrame API so that Catalyst and AQE plan the work:

* ``functions``  – column expressions (stamp decoding, surrogate keys, rates)
* ``operators``  – generic table operators (dedup, merge, SCD2, as-of join,
  ranking, data checks, diffs, monitors)
* ``sources``    – declared feed schemas, readers and the versioned table store
* ``plans``      – the domain jobs composed from the operators
* ``streaming``  – Structured Streaming variants of the staging and upserts
* ``jobs``       – one ``(spark, tables_dir)`` entry point per published query
"""

__version__ = "0.1.0"
