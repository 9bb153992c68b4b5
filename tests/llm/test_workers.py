"""Tests for the batching of texts sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import col, rpad

from fieldgrant.llm.workers import BATCH_BYTES, BATCH_BYTES_CONF_KEY, text_udf


def test_long_texts_are_all_processed_in_bounded_batches(spark):
    session = spark.newSession()
    text_bytes = BATCH_BYTES // 4
    texts_df = session.range(20, numPartitions=1).select(
        rpad(col("id").cast("string"), text_bytes, "x").cast("binary").alias("text")
    )
    batch_size_udf = text_udf(
        session, lambda batch: pa.repeat(len(batch), len(batch)), "long", 1 << 30
    )
    batch_sizes = [
        size for (size,) in texts_df.select(batch_size_udf("text")).collect()
    ]
    assert len(batch_sizes) == 20
    assert max(batch_sizes) <= 5


def test_preserves_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF_KEY, "1000")
    text_udf(session, lambda batch: batch, "binary")
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == "1000"
