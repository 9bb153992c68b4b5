"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and pigeonhole blocking.

If two fingerprints differ in at most d bits, they differ in at most d blocks, however the bits are
split (Manku et al. 2007). Joining on blocks therefore finds every pair within that distance.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fieldgrant.llm.corpus import apply_findings, row_key
from fieldgrant.llm.expressions import let, utf8_bytes
from fieldgrant.llm.workers import text_udf
from fieldgrant.operators.components import connected_components
from fieldgrant.operators.joins import skew_join
from fieldgrant.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

# A bucket holds the fingerprints that have the same `bits` under the same `mask`.
BUCKET_KEY = ["mask", "bits"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of matching fingerprints.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    is treated as one shingle. Null and blank texts have a fingerprint of zero and are matched like
    any other. A bit set in exactly half of the shingle hashes resolves to 0. Empty input returns
    no rows. Each text is hashed in full, in time and memory linear in its length.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.

    Returns:
        One row per input row, including duplicates: `doc_id`, `fingerprint` (64 bits as a bigint)
        and `component_id`, the smallest id in the group, or null if all of its ids are null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = skew_join(
        fingerprints,
        _find_duplicate_groups(fingerprints, max_distance),
        "fingerprint",
        spread_by="row",
    )
    component_id = coalesce("leader.doc_id", "row.doc_id")
    return grouped.select(
        "row.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `group_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text and
    then a hash of all columns, so the result is independent of row order. Only tied rows are
    compared in full, and each task emits one of them per group.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _find_duplicate_groups(fingerprints, max_distance)
    members = materialize(
        skew_join(fingerprints, groups, "fingerprint", "inner", spread_by="row")
        .groupBy("row", "root", (col("row") == col("leader")).alias("leads"))
        .agg((count("*") > 1).alias("repeats"))
    )

    def deduplicate(df: DataFrame, member: Column) -> DataFrame:
        unique_rows = df.filter(
            member.isNull() | (member["leads"] & ~member["repeats"])
        )
        if members.filter(col("leads") & col("repeats")).isEmpty():
            return unique_rows
        return unique_rows.union(
            df.filter(member["leads"] & member["repeats"])
            .select(member["root"].alias("root"), struct("*").alias("whole"))
            .groupBy("root")
            .agg(min_by("whole", xxhash64(to_json("whole"))).alias("whole"))
            .select("whole.*")
        )

    return apply_findings(docs, members, deduplicate)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_udf = text_udf(
        docs.sparkSession, partial(_simhash_batch, shingle_words=shingle_words), "long"
    )
    return materialize(
        docs.select(row_key(), simhash_udf(utf8_bytes("text")).alias("fingerprint"))
    )


def _find_duplicate_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return `fingerprint`, `root` and `leader` (the canonical row's key) for multi-row groups.

    Identical fingerprints are deduplicated first, so exact copies add no cost to the pair search.
    """
    rank = struct(isnull("row.doc_id").alias("lacks_id"), "row")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(rank).alias("rank"), count("*").alias("copies")
        )
    )
    edges = find_near_duplicate_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    leaves = connected_components(edges).toDF("fingerprint", "root")
    roots = leaves.select(col("root").alias("fingerprint"), "root").distinct()
    duplicates = materialize(
        distinct_fingerprints.join(leaves.unionByName(roots), "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select("fingerprint", "rank", coalesce("root", "fingerprint").alias("root"))
    )
    canonical_keys = duplicates.groupBy("root").agg(
        F.min("rank")["row"].alias("leader")
    )
    return materialize(
        skew_join(
            duplicates.drop("rank"), canonical_keys, "root", "inner", "fingerprint"
        )
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 256
) -> DataFrame:
    """Find all pairs of distinct fingerprints within `max_distance` bits. Pairs may be repeated.

    The bits are split into `max_distance` + 2 blocks, and each pair of blocks forms a bucket key.
    Only buckets with at most `max_bucket` members are searched. Oversized buckets, such as those
    caused by many near-duplicates, are split again by applying the pigeonhole principle to the
    bits that still vary within the bucket.

    Args:
        fingerprints: A single bigint column `fingerprint`, without duplicates.
        max_distance: Maximum Hamming distance of a pair.
        max_bucket: Maximum bucket size. Bounds comparisons per member without changing the result.

    Returns:
        `fingerprint` and `other`, where `fingerprint` < `other`.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of max_bucket"
        )
    masks = array(
        *(lit(mask).cast("long") for mask in _block_pair_masks(max_distance + 2))
    )
    members = _assign_buckets(fingerprints, masks)
    pairs = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_buckets = materialize(
            members.groupBy(*BUCKET_KEY)
            .agg(count("*").alias("members"), varying_bits.alias("varying"))
            .filter(col("members") > max_bucket)
            .select(
                *BUCKET_KEY,
                _refine_masks(col("varying"), max_distance + 1).alias("finer"),
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(
                DataFrame.unionByName,
                pairs,
                _verify_candidate_pairs(members, max_distance),
            )
        joined = skew_join(
            members, oversized_buckets, BUCKET_KEY, spread_by="fingerprint"
        )
        pairs.append(
            _verify_candidate_pairs(
                joined.filter(isnull("finer")).drop("finer"), max_distance
            )
        )
        members = materialize(_assign_buckets(joined, col("finer")).distinct())


def _block_pair_masks(n_blocks: int) -> list[int]:
    """Split the bits into `n_blocks` blocks and return a signed 64-bit mask for each pair."""
    masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    pair_masks = [left | right for left, right in combinations(masks, 2)]
    return np.array(pair_masks, np.uint64).view(np.int64).tolist()


def _refine_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Build `n_blocks` masks, each covering all constant bits and one block of the varying bits."""
    single_bits = expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit))"
    )

    def build_mask(bits: Column, block: int) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % n_blocks == block)
        return aggregate(
            block_bits, bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return let(
        F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0),
        lambda bits: array(*(build_mask(bits, block) for block in range(n_blocks))),
    )


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _verify_candidate_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    left, right = col("fingerprint"), col("other")
    return (
        members.join(members.withColumnRenamed("fingerprint", "other"), BUCKET_KEY)
        .filter((left < right) & (bit_count(left.bitwiseXOR(right)) <= max_distance))
        .select(left, right)
    )
