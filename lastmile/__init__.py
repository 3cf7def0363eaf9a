"""Last-mile delivery fleet analytics on Spark.

The package computes punctuality, fuel, cost, revenue and load metrics from
fleet tables (vehicles, drivers, routes, trips, deliveries, maintenance),
audits data quality, loads a star-schema warehouse in repeatable batch or
streaming runs, serves sales and operations views, and synthesizes
consistent fleet data of any size.

Layout:

- ``sources``: reading and writing tables with their declared schemas,
  raw scan landing, clustered layouts.
- ``functions``: column expressions shared by the operators (rounding,
  time keys, repeatable draws, join helpers).
- ``operators``: DataFrame-to-DataFrame steps (extract, KPIs, quality
  checks, reports, keys, dimensions, facts, views, synthesis).
- ``plans``: multi-step jobs (batch ETL, warehouse layout, data generation).
- ``streaming``: Structured Streaming jobs (incremental load, alerts, scans).
- ``jobs``: one function per named query, taking ``(spark, root)`` where
  ``root`` is a folder of Parquet tables.
"""

__all__ = ["jobs"]
