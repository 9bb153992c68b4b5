"""Write and read a corpus as a single ordered, sharded stream of token ids.

A store is a directory with three parts:

    ids/         shard files, encoded with `plane_format`
    documents/   Parquet index: `doc_id`, `shard`, `file`, `offset` within the shard and `n_tokens`
    shards/      Parquet index: `shard`, `n_tokens` and `first_token`, its offset in the stream

Each task attempt writes shards under unique file names, and `documents` references only those from
the attempt that Spark commits. Executor loss and speculative execution therefore leave orphaned
files at worst. `shards` is written last; a store without it is incomplete and cannot be read.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from fieldgrant.llm.expressions import utf8_bytes
from fieldgrant.llm.plane_format import PLANE_BITS, PlaneReader, PlaneWriter
from fieldgrant.llm.tokens import ID_BYTES, SPLIT_BYTES, broadcast_encoder
from fieldgrant.llm.workers import (
    SLICE_BYTES,
    prepare_workers,
    iter_slices,
    split_ranges_by_size,
)
from fieldgrant.operators.ordering import with_running_total
from fieldgrant.sources.filesystem import FileSystem
from fieldgrant.workspace import temporary_steps

DOCUMENT_INDEX_SCHEMA = (
    "doc_id long, shard long, file string, offset long, n_tokens long"
)
SHARD_INDEX_SCHEMA = "shard long, n_tokens long, first_token long"
DOCUMENT_IDS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# A shard number is the partition id followed by this many bits for its index within the partition.
PART_BITS = 16

# Also cap the documents per shard, because the task buffers their index rows in memory.
MAX_SHARD_DOCUMENTS = 1 << 18


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    block_ids: int = 1 << 17,
    plane_bits: int = 8,
    shard_ids: int = 1 << 28,
) -> None:
    """Tokenize documents and write them in ascending `doc_id` order, each terminated by `end_id`.

    Texts are range-partitioned by id in a single shuffle and then tokenized. A null or empty text
    produces only `end_id`. All rows are written, including duplicates. Null ids sort first, and
    ties are broken by a hash of the text. Empty input produces an empty store.

    Args:
        docs: An integer `doc_id` and `text`; other columns are ignored.
        path: Output directory. Must not exist, and must be accessible to both Spark and pyarrow.
        tokenizer_path: A `tokenizers` JSON file. Defaults to `tokens.resolve_tokenizer_path()`.
        end_id: End-of-document token id.
        block_ids: Number of token ids per block, the unit of compression and random access.
        plane_bits: 8 for byte planes, 1 for bit planes.
        shard_ids: Target token count per shard. A shard closes after the document that reaches it.
    """
    if plane_bits not in PLANE_BITS or block_ids < 1:
        raise ValueError(
            f"plane_bits must be one of {PLANE_BITS}, and block_ids positive"
        )
    spark = docs.sparkSession
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    sort_keys = [col("doc_id"), xxhash64("text")]
    # Including the source partition id lets duplicate rows be split across range partitions.
    source_partition = spark_partition_id().alias("origin")
    sorted_docs = (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), "text", source_partition
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", utf8_bytes("text").alias("text"))
    )
    write_partition = partial(
        _write_shards,
        store=fs.absolute(path),
        encoder=broadcast_encoder(spark, tokenizer_path, end_id),
        shard_ids=shard_ids,
        new_writer=partial(PlaneWriter, block_ids=block_ids, plane_bits=plane_bits),
    )
    sorted_docs.mapInArrow(write_partition, DOCUMENT_INDEX_SCHEMA).write.parquet(
        f"{path}/documents"
    )

    doc_index = spark.read.schema(DOCUMENT_INDEX_SCHEMA).parquet(f"{path}/documents")
    shard_sizes = doc_index.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    with temporary_steps(spark):
        shards = with_running_total(shard_sizes, "shard", "n_tokens")
        first_token = col("preceding").alias("first_token")
        shards.select("shard", "n_tokens", first_token).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as `doc_id`, `start` (token offset in the stream), `n_tokens` and `ids`."""
    prepare_workers(spark)
    shards = (
        spark.read.schema(SHARD_INDEX_SCHEMA).parquet(f"{path}/shards").drop("n_tokens")
    )
    doc_index = spark.read.schema(DOCUMENT_INDEX_SCHEMA).parquet(f"{path}/documents")
    read_partition = partial(_read_shards, store=FileSystem(spark, path).absolute(path))
    # Index rows are far smaller than the data they reference, so Spark must not coalesce partitions.
    return (
        doc_index.repartition(max(shards.count(), 1), "shard")
        .join(shards, "shard")
        .sortWithinPartitions("shard", "offset")
        .withColumn("start", col("first_token") + col("offset"))
        .mapInArrow(read_partition, DOCUMENT_IDS_SCHEMA)
    )


def _resolve_shard_dir(store: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a store's Hadoop URI to a pyarrow filesystem and shard directory path."""
    scheme, _, location = store.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}/ids")


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    store: str,
    encoder: Broadcast,
    shard_ids: int,
    new_writer: Callable[[BinaryIO], PlaneWriter],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and write shards in a single step, to avoid using two Python workers per task."""
    fs, shard_dir = _resolve_shard_dir(store)
    fs.create_dir(shard_dir)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple[int | None, pa.Scalar]]:
        ids = chain.from_iterable(
            map(encoder.value.encode, iter_slices(batch["text"], SPLIT_BYTES))
        )
        return zip(batch["doc_id"].to_pylist(), ids, strict=True)

    documents = chain.from_iterable(map(tokenize_batch, batches))
    for part, first_doc in enumerate(documents):
        if part >> PART_BITS:
            raise ValueError("shard_ids is too small for partitions of this size")
        shard = (TaskContext.get().partitionId() << PART_BITS) + part
        filename = f"{shard:016d}-{uuid4().hex}.ids"
        index_rows = []
        with fs.open_output_stream(f"{shard_dir}/{filename}") as file:
            writer = new_writer(file)
            for doc_id, ids in chain([first_doc], documents):
                offset = writer.count
                writer.append(ids.as_py())
                index_rows.append((doc_id, offset, writer.count - offset))
                if writer.count >= shard_ids or len(index_rows) == MAX_SHARD_DOCUMENTS:
                    break
            writer.finish()
        doc_ids, offsets, token_counts = zip(*index_rows, strict=True)
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "shard": pa.repeat(shard, len(index_rows)),
                "file": pa.repeat(filename, len(index_rows)),
                "offset": offsets,
                "n_tokens": token_counts,
            }
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], store: str
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = _resolve_shard_dir(store)
    for filename, index_batches in groupby(_iter_index_batches(batches), itemgetter(0)):
        with fs.open_input_file(f"{shard_dir}/{filename}") as file:
            reader = PlaneReader(file)
            for _, batch in index_batches:
                ids = map(
                    reader.read,
                    batch["offset"].to_pylist(),
                    batch["n_tokens"].to_pylist(),
                )
                metadata = batch.select(["doc_id", "start", "n_tokens"])
                yield metadata.append_column("ids", pa.array(ids, pa.binary()))


def _iter_index_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield batches of consecutive index rows, each covering a few megabytes of ids in one file."""
    for batch in batches:
        for filename, count in (
            entry.values() for entry in batch["file"].value_counts().to_pylist()
        ):
            rows, batch = batch[:count], batch[count:]
            for start, end in split_ranges_by_size(
                rows["n_tokens"].to_numpy() * ID_BYTES, SLICE_BYTES
            ):
                yield filename, rows[start:end]
