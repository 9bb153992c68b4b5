"""Measure term divergence between the sources of each language and find their distinctive terms.

The metric is chi-squared over smoothed term shares, in exact integer arithmetic. For a group with N
occurrences of its language's V terms, a term's share is p = 1 + SCALE * (count + 1) // (N + V).
Its cost against a reference share q is (p - q)^2 // q.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from fieldgrant.llm.count_trees import EMPTY_NODE, CountForest
from fieldgrant.llm.expressions import null_to_empty, utf8_bytes
from fieldgrant.llm.workers import (
    BATCH_BYTES,
    build_binary_array,
    flatten_binary_array,
    prepare_workers,
    split_ranges_by_size,
)
from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.operators.reshape import alias_columns
from fieldgrant.workspace import materialize

SCALE = 1_000_000_000

# A term is a run of ASCII letters and non-ASCII characters. This table lowercases ASCII letters
# and maps all other ASCII bytes to spaces.
TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()

GROUP_KEY = ["lang", "source"]

# A task compares two blocks of sources on one vocabulary segment at a time. This limits it to
# about two million counts, regardless of how many terms and sources a language has.
SEGMENT_TERMS = 30_000
BLOCK_SOURCES = 32
TILE_KEY = ["lang", "segment", "low_block", "high_block"]

_COST_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "item": pa.string(),
        "value": pa.int64(),
    }
)


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Compare each source with every other source in its language and with the language overall.

    A null text, language or source is treated as an empty string. Every row counts as a document,
    including duplicates. A source without terms is compared like any other, and in a language
    without terms all values are 0. Empty input yields no rows. Each text needs about twenty times
    its size in worker memory.

    Args:
        docs: Documents with `text`, `lang` and `source`; other columns are ignored.
        min_documents: The minimum document frequency for a term to be in a language's vocabulary.
        top_terms: The number of most distinctive terms to list per source.

    Returns:
        `lang`, `source`, `part`, `item`, `value` and `rank`. For part `pair`, the item is another
        source and the value is the total cost of all terms against that source's shares. For part
        `term`, the item is a term that occurs in the source with a larger share than in its
        language, and the value is its cost against the language's share. Rows are ranked by
        descending value, with ties broken by item.
    """
    return audit_counts(_compute_term_subtotals(docs), min_documents, top_terms)


def count_terms(docs: DataFrame) -> DataFrame:
    """Compute the term counts that `audit_sources` needs, which can be stored to avoid a rescan.

    Returns:
        One row per `lang`, `source` and `term`, however rare, with its `count` and `documents`.
        Each group also gets an empty term with zero counts, so groups without terms are preserved.
    """
    return _sum_subtotals(_compute_term_subtotals(docs))


def audit_counts(
    subtotals: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Compute `audit_sources` from the union of `count_terms` results for the parts of a corpus.

    This allows incremental audits, whose cost depends only on the new documents and the vocabulary.
    """
    counts = materialize(_compute_vocabulary_counts(subtotals, min_documents))
    group_stats = materialize(_compute_group_stats(counts))
    terms = skew_join(
        counts.filter(col("term") != ""),
        group_stats,
        GROUP_KEY,
        "inner",
        spread_by="term",
    )
    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*GROUP_KEY).orderBy(*order))
    parts = {
        "pair": _compute_pairwise_costs(terms, group_stats).withColumn("rank", rank),
        "term": top_n_per_group(
            _find_overrepresented_terms(terms), top_terms, order, GROUP_KEY, "rank"
        ),
    }
    ranked_pairs, ranked_terms = (
        df.select(*GROUP_KEY, lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    )
    return ranked_pairs.union(ranked_terms)


def _compute_term_subtotals(docs: DataFrame) -> DataFrame:
    prepare_workers(docs.sparkSession)
    group_cols = (
        null_to_empty(col(name).cast("string")).alias(name) for name in GROUP_KEY
    )
    schema = "lang string, source string, term string, count long, documents long"
    return docs.select(*group_cols, utf8_bytes("text").alias("text")).mapInArrow(
        _count, schema
    )


def _sum_subtotals(subtotals: DataFrame) -> DataFrame:
    sums = alias_columns(count=F.sum("count"), documents=F.sum("documents"))
    return subtotals.groupBy(*GROUP_KEY, "term").agg(*sums)


def _compute_vocabulary_counts(subtotals: DataFrame, min_documents: int) -> DataFrame:
    """Compute the per-group `count` and per-language `lang_count` of each vocabulary `term`.

    Each group also has the empty term, with count 0. `is_first` flags one row per language for
    each non-empty term.
    """
    # Each window partition has only one row per source.
    term_window = Window.partitionBy("lang", "term")
    is_term = col("term") != ""
    lang_stats = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "is_first": is_term & (col("source") == F.min("source").over(term_window)),
    }
    return (
        _sum_subtotals(subtotals)
        .withColumns(lang_stats)
        .filter(~is_term | (col("documents") >= min_documents))
        .drop("documents")
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in split_ranges_by_size(
            np.diff(flatten_binary_array(batch["text"])[1]), BATCH_BYTES
        ):
            yield from _count_batch_terms(batch[start:end])


def _count_batch_terms(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield term counts and document frequencies for each group in a batch of documents."""
    langs, sources = (
        docs[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEY
    )
    group_keys = langs.astype(np.int64) * len(docs) + sources
    _, first_rows, doc_groups = np.unique(
        group_keys, return_index=True, return_inverse=True
    )

    def build_batch(
        group_ids: np.ndarray, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {name: docs[name].take(first_rows[group_ids]) for name in GROUP_KEY}
            | columns
        )

    zeros = np.zeros(len(first_rows), np.int64)
    empty_terms = pa.repeat("", len(first_rows))
    yield build_batch(
        np.arange(len(first_rows)), term=empty_terms, count=zeros, documents=zeros
    )

    data, offsets = flatten_binary_array(docs["text"])
    normalized = build_binary_array(
        np.frombuffer(data.tobytes().translate(TERM_TRANSLATION_TABLE), np.uint8),
        offsets,
    )
    words = pc.ascii_split_whitespace(normalized.view(pa.string()))
    is_term = pc.greater(pc.binary_length(words.values), 0)
    terms = words.values.filter(is_term).dictionary_encode()
    doc_indices = pc.list_parent_indices(words).filter(is_term).to_numpy()
    term_group_keys = (
        terms.indices.to_numpy().astype(np.int64) * len(first_rows)
        + doc_groups[doc_indices]
    )
    postings, counts = np.unique(
        term_group_keys * len(docs) + doc_indices, return_counts=True
    )
    starts = np.flatnonzero(np.diff(postings // len(docs), prepend=-1))
    term_ids, group_ids = np.divmod(postings[starts] // len(docs), len(first_rows))
    yield build_batch(
        group_ids,
        term=terms.dictionary.take(term_ids),
        count=np.add.reduceat(counts, starts),
        documents=np.diff(starts, append=len(postings)),
    )


def _compute_group_stats(counts: DataFrame) -> DataFrame:
    """Compute the `mass` (N + V) of each group and its language, and the tiling parameters."""
    # Each window partition has only one row per source.
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("firsts").over(lang_window)
    member_index = row_number().over(lang_window.orderBy("source")) - 1
    totals = counts.groupBy(*GROUP_KEY).agg(
        *alias_columns(total=F.sum("count"), firsts=count_if("is_first"))
    )
    return totals.select(
        *GROUP_KEY,
        *alias_columns(
            member=member_index,
            vocabulary=vocab_size,
            mass=col("total") + vocab_size,
            lang_mass=F.sum("total").over(lang_window) + vocab_size,
            block=floor(member_index / BLOCK_SOURCES),
            blocks=ceil(F.count("*").over(lang_window) / BLOCK_SOURCES),
            segments=greatest(ceil(vocab_size / SEGMENT_TERMS), lit(1)),
        ),
    )


def _compute_pairwise_costs(terms: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Compute each group's cost (`value`) against each other source (`item`), summed over tiles."""

    def assign_tiles(df: DataFrame, segment: Column, *columns: str) -> DataFrame:
        other_block = explode(sequence(lit(0), col("blocks") - 1))
        block_pair = alias_columns(
            low_block=least("block", "other"), high_block=greatest("block", "other")
        )
        replicated = df.withColumn("segment", segment).withColumn("other", other_block)
        return replicated.select("lang", "segment", *block_pair, *columns)

    term_segment = pmod(xxhash64("term"), "segments")
    all_segments = explode(sequence(lit(0), col("segments") - 1))
    counts = assign_tiles(terms, term_segment, "member", "term", "count")
    members = assign_tiles(
        group_stats, all_segments, "member", "source", "block", "mass", "vocabulary"
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
    tiles = counts.groupBy(*TILE_KEY).cogroup(
        members.toDF(*members.columns).groupBy(*TILE_KEY)
    )
    costs = tiles.applyInArrow(
        _compute_tile_costs, "lang string, source string, item string, value long"
    )
    return costs.groupBy(*GROUP_KEY, "item").agg(F.sum("value").alias("value"))


def _compute_tile_costs(counts: pa.Table, members: pa.Table) -> pa.Table:
    """Compute one segment's partial cost for each source pair from two blocks, in both directions.

    The first segment adds a baseline cost for the whole vocabulary, as if all counts were zero.
    Every segment then adds only the difference from that baseline for terms in either source.
    """
    forest = CountForest(_build_count_matrix(counts, members["member"]))
    groups = members.to_pylist()
    leaves = forest.leaves.astype(object)
    shares = [
        (1 + SCALE * (leaves + 1) // max(g["mass"], 1)).astype(np.int64) for g in groups
    ]

    def score_pair(
        i: int, j: int, left: np.ndarray, right: np.ndarray, weights: np.ndarray
    ) -> dict:
        group, p, q = groups[i], shares[i], shares[j]
        baseline_cost = _chi_square_cost(p[EMPTY_NODE], q[EMPTY_NODE])
        cost = weights @ (_chi_square_cost(p[left], q[right]) - baseline_cost)
        cost += baseline_cost * group["vocabulary"] * (group["segment"] == 0)
        return group | {"item": groups[j]["source"], "value": int(cost)}

    costs = []
    for i, j in combinations(range(len(groups)), 2):
        group = groups[i]
        if {group["block"], groups[j]["block"]} == {
            group["low_block"],
            group["high_block"],
        }:
            left, right, weights = forest.leaf_pairs(i, j)
            costs += score_pair(i, j, left, right, weights), score_pair(
                j, i, right, left, weights
            )
    return pa.Table.from_pylist(costs, _COST_SCHEMA)


def _build_count_matrix(counts: pa.Table, members: pa.ChunkedArray) -> np.ndarray:
    """Build a tile's member-by-term matrix, sorting terms by frequency to group similar counts."""
    terms = counts["term"].combine_chunks().dictionary_encode()
    matrix = np.zeros((len(members), len(terms.dictionary)), np.int64)
    row_indices = pc.index_in(counts["member"], members.combine_chunks()).to_numpy()
    matrix[row_indices, terms.indices.to_numpy()] = counts["count"].to_numpy()
    return matrix[:, np.argsort(-matrix.sum(axis=0))]


def _chi_square_cost(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def share(count: Column, mass: Column) -> Column:
    """Compute a term's smoothed share, using slower decimals only where 64 bits would overflow."""
    long_share = call_function("div", (count + 1) * SCALE, mass)
    decimal_share = call_function(
        "div", (count + 1).cast("decimal(19,0)") * SCALE, mass
    )
    return 1 + when(count < (1 << 63) // SCALE - 1, long_share).otherwise(decimal_share)


def _find_overrepresented_terms(terms: DataFrame) -> DataFrame:
    """Return the terms, as `item`, whose share in a group exceeds their share in its language."""
    p, q = col("p"), col("q")
    shares = {
        "p": share(col("count"), col("mass")),
        "q": share(col("lang_count"), col("lang_mass")),
    }
    cost = call_function("div", (p - q) * (p - q), q)
    overrepresented = terms.withColumns(shares).filter(p > q)
    return overrepresented.select(
        *GROUP_KEY, *alias_columns(item=col("term"), value=cost)
    )
