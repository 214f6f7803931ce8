"""trackflow: GPS trajectory analytics on Apache Spark.

Raw GPS track files are parsed into a point table, cleaned into staged points,
measured segment by segment with the haversine formula, and rolled up into
activity, user and monthly-retention tables, with data-quality checks, reports,
batch and streaming ingestion. Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
