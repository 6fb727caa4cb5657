"""Spark session tuning for these jobs. The settings do not affect results."""

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    # An analysis generates several hundred classes, most of them reused across steps and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs a round trip to the JVM for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Shuffled assignments compress so well that even a 1 MB partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming jobs checkpoint in every micro-batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(name: str = "armwise") -> SparkSession.Builder:
    """Return a builder with ``TUNING_CONFIG`` applied, which callers can configure further."""
    return SparkSession.builder.appName(name).config(map=TUNING_CONFIG)
