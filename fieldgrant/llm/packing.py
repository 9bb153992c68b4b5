"""Packing tokenized documents into training sequences using best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al. 2024). A sequence has three capacity
limits: tokens, documents and attention cost. Chunks are assigned, longest first, to the best-fitting
sequence that satisfies all three, using one of the heuristics of Panigrahy et al. (2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from fieldgrant.llm.corpus import unused_column_name
from fieldgrant.llm.tokens import ID_BYTES, make_tokenize_udf
from fieldgrant.llm.workers import ship_library
from fieldgrant.operators.joins import skew_join
from fieldgrant.workspace import materialize

FIT_HEURISTICS = ("norm", "dot")
PLACEMENT_COLUMNS = ("sequence_id", "offset")

# Number of low bits of a sequence id that hold its index in the shard. The rest hold the shard id.
SEQUENCE_BITS = 32

# Up to this many chunks with the same id, index and length share a shard. Larger groups are salted.
MAX_ALIKE = 16


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and the heuristic used to select one for each chunk.

    Attributes:
        tokens: Sequence length in tokens.
        documents: Maximum number of chunks per sequence. By default only the token limit applies.
        attention: Maximum sum of squared chunk lengths, i.e. the intra-document attention cost.
            Defaults to the cost of one full-length chunk. A chunk over the limit is packed alone.
        weights: Weights of unused tokens, documents and attention, each as a fraction of its
            capacity. Tokens have the highest weight because they determine training cost.
        rule: `norm` minimizes the weighted norm of the capacity remaining after adding the chunk.
            `dot` minimizes the weighted dot product of remaining capacity and demand.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"

    def __post_init__(self) -> None:
        if self.rule not in FIT_HEURISTICS:
            raise ValueError(f"the rule must be one of {FIT_HEURISTICS}")
        if self.limits.min() < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits, with defaults applied."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention])


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into chunks of `max_tokens`; the last may be shorter.

    A null or empty text yields only the EOS token. Every row is chunked independently, including
    duplicates and null ids. Columns other than `doc_id` and `text` are ignored. Empty input returns
    no chunks. Each text is tokenized whole, in time and memory proportional to its length.

    Returns:
        `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`
        and `ids`.
    """
    tokenize = make_tokenize_udf(docs.sparkSession, tokenizer_path, eos_id)
    chunk_bytes = max_tokens * ID_BYTES
    last_chunk_idx = floor((octet_length("ids") - 1) / chunk_bytes).cast("int")
    return (
        docs.select("doc_id", tokenize("text").alias("ids"))
        .withColumn("piece", explode(sequence(lit(0), last_chunk_idx)))
        .withColumn(
            "ids", substring("ids", col("piece") * chunk_bytes + 1, chunk_bytes)
        )
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * max_tokens).alias("start"),
            (octet_length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, overwriting any columns with those names.

    Chunks are hash-partitioned into shards, so each shard is a representative sample of the corpus
    regardless of sources or duplicates. Shards are packed independently, at a cost of about one
    partially filled sequence each. Equal-length chunks are ordered by `doc_id` and `piece`, and ties
    between sequences go to the earliest, so the result does not depend on row order. The exception
    is a hot key shared by more than `MAX_ALIKE` chunks, caused by duplicate rows or null ids. Those
    chunks are partitioned by row position to avoid skew.

    Args:
        chunks: `doc_id`, `piece`, a `length` from 1 to the token limit, and any other columns.
        capacity: Sequence limits. Defaults to 2048 tokens.
        shard_pieces: Average number of chunks per shard, which one task packs at a time.
    """
    capacity = capacity or SequenceCapacity()
    ship_library(chunks.sparkSession)
    has_invalid_length = ~coalesce(
        col("length").between(1, capacity.tokens), lit(False)
    )
    observation = Observation()
    metrics = count("*").alias("pieces"), count_if(has_invalid_length).alias("misfits")
    materialized = materialize(
        chunks.drop(*PLACEMENT_COLUMNS).observe(observation, *metrics)
    )
    if observation.get["misfits"]:
        raise ValueError(
            f"{observation.get['misfits']} pieces are not 1 to {capacity.tokens} tokens long"
        )

    shard_col = unused_column_name(materialized, "_shard")
    num_shards = max(math.ceil(observation.get["pieces"] / shard_pieces), 1)

    def pack_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        length_order = pc.sort_indices(table, sort_keys).to_numpy()
        assignments, offsets = best_fit(
            table["length"].to_numpy()[length_order], capacity
        )
        sequence_order = np.argsort(assignments, kind="stable")
        sequence_ids = (key[0].as_py() << SEQUENCE_BITS) + assignments
        packed = table.drop_columns(shard_col).take(length_order[sequence_order])
        for name, values in zip(
            PLACEMENT_COLUMNS, (sequence_ids, offsets), strict=True
        ):
            packed = packed.append_column(name, pa.array(values[sequence_order]))
        return packed

    schema = StructType(list(materialized.schema))
    for name in PLACEMENT_COLUMNS:
        schema.add(name, LongType())
    # Partition directly by shard id; rehashing would give some tasks several shards and others none.
    num_partitions = min(
        num_shards,
        int(materialized.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sharded = _with_shard_hash(materialized, shard_col).withColumn(
        shard_col, pmod(shard_col, num_shards).cast("int")
    )
    return (
        sharded.repartitionById(num_partitions, shard_col)
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema)
    )


def _with_shard_hash(stored: DataFrame, hash_col: str) -> DataFrame:
    """Add a shard hash to materialized chunks that salts hot keys and is stable on task retry."""
    key_hash = xxhash64("doc_id", "piece", "length")
    count_col = unused_column_name(stored, "_alike")
    salt_col = unused_column_name(stored, "_place")
    key_counts = stored.groupBy(key_hash.alias(hash_col)).agg(
        count("*").alias(count_col)
    )
    hot_keys = materialize(key_counts.filter(col(count_col) > MAX_ALIKE))
    if hot_keys.isEmpty():
        return stored.withColumn(hash_col, key_hash)
    metadata = stored.metadataColumn("_metadata")
    # Use only the file name prefix with the task number; the rest differs between runs.
    position_hash = xxhash64(
        substring_index(metadata["file_name"], "-", 2), metadata["row_index"]
    )
    joined = skew_join(
        stored.withColumns({hash_col: key_hash, salt_col: position_hash}),
        hot_keys,
        hash_col,
        spread_by=salt_col,
    )
    shard_hash = when(isnull(count_col), col(hash_col)).otherwise(col(salt_col))
    return joined.withColumn(hash_col, shard_hash).drop(count_col, salt_col)


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return their zero-based sequence indices and offsets."""
    limits = capacity.limits
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    assignments, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_idx, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand).all(axis=0)
        )
        if len(candidates):
            available = remaining[:, candidates].astype(float)
            costs = (
                (available - demand) ** 2
                if capacity.rule == "norm"
                else available * demand
            )
            best_idx = candidates[np.argmin(weights @ costs)]
        else:
            best_idx = num_sequences
            num_sequences = num_sequences + 1
        assignments[chunk_idx], offsets[chunk_idx] = (
            best_idx,
            capacity.tokens - remaining[0, best_idx],
        )
        remaining[:, best_idx] -= demand[:, 0]
    return assignments, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its chunks' `doc_ids` and `lengths`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
