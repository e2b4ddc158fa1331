"""Spark session configuration tuned for this project's jobs."""

from pyspark.sql import SparkSession

# Results never depend on these settings; they only affect performance and timestamp display.
SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs generate the same code on each iteration and exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "waxledger") -> SparkSession.Builder:
    """Return a builder with `SPARK_CONFIG` applied. Master, memory and partition counts are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
