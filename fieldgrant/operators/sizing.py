"""DataFrame size checks based on optimizer estimates. These do not trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate: file size after column pruning, far too high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or 0 if broadcasting is disabled."""
    return max(
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold or is known to be empty."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)
