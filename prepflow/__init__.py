"""prepflow: recipe feed ETL and analytics on Apache Spark.

Reads JSON Lines feeds of recipes (files, URLs or an archive of fetched
lines), converts ISO 8601 preparation and cooking times to minutes with
native Spark expressions, labels each recipe easy, medium or hard, stamps the
run date and appends the result to partitioned Parquet or a catalog table.
Reports over feeds, partner exports and the load history are built on the
same operators.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
