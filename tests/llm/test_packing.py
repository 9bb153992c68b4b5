"""Tests for vector best-fit packing: placement, capacity limits and token preservation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldgrant.llm.packing import (
    FIT_HEURISTICS,
    SEQUENCE_BITS,
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_chunks,
)
from fieldgrant.llm.queries import sequence_packing
from fieldgrant.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    make_text_df,
    physical_plan,
    prose,
    sample_rows,
    with_clashing_columns,
)
from tests.tables import collect_sorted_rows


def reference_pieces(rows, chunk_size):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, ids[start : start + chunk_size].tobytes()


def check_contiguous_sequences(packed_df):
    """Assert that chunks are contiguous and return the chunk lengths of each sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@pytest.mark.parametrize("rule", FIT_HEURISTICS)
def test_best_fit_picks_tightest_sequence_and_earliest_on_ties(rule):
    sequence_ids, offsets = best_fit(
        np.array([6, 7, 7, 3, 4]), SequenceCapacity(10, rule=rule)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 2, 1, 0],
        [0, 0, 0, 7, 6],
    )


def test_weights_trade_off_token_and_attention_capacity():
    lengths = np.array([7, 4, 4, 2])
    assert best_fit(lengths, SequenceCapacity(10, weights=(1, 0, 0)))[0][-1] == 1
    assert best_fit(lengths, SequenceCapacity(10, weights=(0, 0, 1)))[0][-1] == 0


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20)),
    st.integers(1, 5),
    st.integers(1, 400),
    st.sampled_from(FIT_HEURISTICS),
)
def test_best_fit_respects_limits_and_opens_sequences_only_when_needed(
    lengths, max_docs, max_attention, rule
):
    def fits(sizes):
        return (
            sum(sizes) <= 20
            and len(sizes) <= max_docs
            and sum(n * n for n in sizes) <= max_attention
        )

    sequences = defaultdict(list)
    placements = best_fit(
        np.array(lengths, int), SequenceCapacity(20, max_docs, max_attention, rule=rule)
    )
    for length, sequence_id, offset in zip(lengths, *placements, strict=True):
        candidates = [
            candidate_id
            for candidate_id, sizes in sequences.items()
            if fits([*sizes, length])
        ]
        assert sequence_id in (candidates or [len(sequences)])
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)


def reference_packing(lengths, capacity):
    """Yield each chunk's sequence id and offset, using exhaustive search and exact fractions."""
    limits, sequences = capacity.limits.tolist(), []

    def utilization(sizes):
        return list(
            map(Fraction, (sum(sizes), len(sizes), sum(n * n for n in sizes)), limits)
        )

    def score_fit(sizes, length):
        terms = zip(
            map(Fraction, capacity.weights),
            utilization(sizes),
            utilization([length]),
            strict=True,
        )
        if capacity.rule == "norm":
            return sum(
                weight * (1 - used - demand) ** 2 for weight, used, demand in terms
            )
        return sum(weight * (1 - used) * demand for weight, used, demand in terms)

    for length in lengths:
        candidates = [
            i
            for i, sizes in enumerate(sequences)
            if max(utilization([*sizes, length])) <= 1
        ]
        _, best_id = min(
            ((score_fit(sequences[i], length), i) for i in candidates),
            default=(0, None),
        )
        if best_id is None:
            best_id = len(sequences)
            sequences.append([])
        yield best_id, sum(sequences[best_id])
        sequences[best_id].append(length)


@pytest.mark.parametrize("rule", FIT_HEURISTICS)
@pytest.mark.parametrize("weights", [(1, 0.25, 0.5), (0.125, 1, 2)])
def test_packing_matches_exhaustive_search(spark, rule, weights):
    # Powers of two keep floating-point arithmetic exact, so rounding cannot affect ties.
    capacity = SequenceCapacity(
        64, documents=4, attention=2048, weights=weights, rule=rule
    )
    lengths = random.Random(0).choices([*range(1, 65), *[*range(1, 16)] * 6], k=300)
    sorted_ids = sorted(range(300), key=lambda doc_id: -lengths[doc_id])
    placements = reference_packing([lengths[doc_id] for doc_id in sorted_ids], capacity)
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    assert collect_sorted_rows(
        pack_chunks(chunks_df, capacity), "doc_id", "sequence_id", "offset"
    ) == sorted(
        (doc_id, *placement)
        for doc_id, placement in zip(sorted_ids, placements, strict=True)
    )


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_data):
    packed_df = spark.createDataFrame(sequence_packing(spark, sample_data).toArrow())
    docs = [(row["doc_id"], row["text"]) for row in sample_rows(sample_data)]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(
        (*location, len(ids) // 4, zlib.crc32(ids))
        for *location, ids in reference_pieces(docs, 2048)
    )
    token_counts = list(map(sum, check_contiguous_sequences(packed_df)))
    assert max(token_counts) <= 2048
    assert len(token_counts) <= math.ceil(sum(token_counts) / 2048) + 1


def test_edge_case_rows_reassemble_to_token_ids_across_shards(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 63),
    ]
    rows += [
        (5, prose(5, 20_000)),
        *((doc_id, prose(doc_id, doc_id)) for doc_id in range(6, 60)),
    ]
    chunks_df = chunk_documents(
        with_clashing_columns(make_text_df(spark, rows)), max_tokens=64
    )
    extra_columns = {name: chunks_df.piece for name in ("_shard", "offset")}
    packed_df = pack_chunks(
        chunks_df.withColumns(extra_columns),
        SequenceCapacity(64, documents=3),
        shard_pieces=200,
    )
    assert packed_df.columns == [*chunks_df.columns, "_shard", "sequence_id", "offset"]
    assert physical_plan(packed_df).count("Exchange") == 1
    assert all(
        sum(sizes) <= 64 and len(sizes) <= 3
        for sizes in check_contiguous_sequences(packed_df)
    )

    actual = [
        (doc_id, bytes(row.ids[4 * (end - length) : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths), strict=True
        )
    ]
    expected = [(doc_id, ids) for doc_id, _, _, ids in reference_pieces(rows, 64)]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("shared_id", ["7", "NULL"])
def test_skewed_chunks_do_not_overfill_any_shard(shuffling_spark, shared_id):
    chunks_df = shuffling_spark.range(3000).selectExpr(
        f"IF(id % 3 = 0, {shared_id}, id) AS doc_id",
        "0 AS piece",
        "IF(id % 3 = 0, 9, 1 + id % 64) AS length",
        "id AS _metadata",
    )
    packed_df = pack_chunks(chunks_df, SequenceCapacity(64), shard_pieces=100)
    packed_df = shuffling_spark.createDataFrame(packed_df.toArrow())
    shard_sizes = Counter(
        sequence_id >> SEQUENCE_BITS
        for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
    )
    assert max(shard_sizes.values()) < 150
    assert collect_sorted_rows(packed_df, *chunks_df.columns) == collect_sorted_rows(
        chunks_df
    )
    assert max(map(sum, check_contiguous_sequences(packed_df))) <= 64


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, SequenceCapacity(10))


def test_empty_input_returns_no_rows(spark):
    assert pack_chunks(chunk_documents(make_text_df(spark, []))).isEmpty()
