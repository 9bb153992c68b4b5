"""Spark session configuration. These settings affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches for a few hundred groups fit in memory; by default Spark falls back to sort-based
    # aggregation beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile methods above 8000 bytes, so Spark should split such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One load generates a few hundred classes. Caching them, including across the sessions cloned
    # by streaming queries, avoids recompilation and warm-up in later batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state can outgrow the heap. RocksDB keeps it on disk and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit, which provides it."""
    builder = SparkSession.builder.appName("fieldgrant")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
