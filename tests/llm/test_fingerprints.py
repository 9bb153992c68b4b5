"""Tests for consistent weighted sampling against exact generalized Jaccard similarity."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fieldgrant.llm.fingerprints import (
    estimate_similarity,
    compute_signatures,
    with_fingerprints,
)
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_text_df,
    physical_plan,
    prose,
    with_clashing_columns,
)
from tests.tables import collect_sorted_rows


def signed(texts, num_samples=128):
    return compute_signatures(
        pa.array([text.encode() for text in texts], pa.binary()), num_samples
    )


def generalized_jaccard(left, right):
    left = Counter(left.split())
    right = Counter(right.split())
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a", "a a a a"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a " * 1000 + "b", "a " * 700 + "c " * 5),
        ("a b c", "d e f"),
        (prose(1, 400), prose(1, 300) + " " + prose(2, 100)),
        (prose(1, 2000), prose(2, 2000)),
    ],
    ids=[
        "one term",
        "swapped weights",
        "heavy term",
        "disjoint",
        "edited",
        "unrelated",
    ],
)
def test_collision_rate_approximates_generalized_jaccard(one, other):
    left_signature, right_signature = signed([one, other], 4000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        generalized_jaccard(one, other), abs=0.025
    )


def test_signature_depends_only_on_bag_of_words():
    text = prose(0, 3000)
    reordered = "\n".join(sorted(text.upper().split()))
    batch_signatures = signed([prose(1, 5000), "", f" {reordered}\t", "ba ba"])
    assert (signed([text])[0] == batch_signatures[2]).all()


def test_handles_null_long_and_duplicate_rows_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, prose(4, 200_000))] * 2,
    ]
    fingerprinted_df = with_fingerprints(
        with_clashing_columns(make_text_df(spark, rows), "fingerprint")
    )
    assert fingerprinted_df.columns == [
        "doc_id",
        "text",
        *CLASHING_NAMES,
        "fingerprint",
    ]
    expected = [(doc_id, signed([text or ""]).tobytes()) for doc_id, text in rows]
    assert collect_sorted_rows(fingerprinted_df, "doc_id", "fingerprint") == expected
    assert expected[1][1] == expected[3][1] == bytes(512)


def test_estimates_similarity_of_two_columns_without_shuffle(spark):
    pairs = [(0, "a b", "B a"), (1, None, ""), (2, "", "a"), (3, "a " * 30, "a " * 10)]
    pairs_df = spark.createDataFrame(pairs, "id int, one string, other string")
    fingerprinted_df = with_fingerprints(
        pairs_df, {"left": "one", "right": "other"}, samples=1024
    )
    similarity_df = fingerprinted_df.select(
        "id", estimate_similarity("left", col("right"))
    )
    assert [
        similarity for _, similarity in collect_sorted_rows(similarity_df)
    ] == pytest.approx([1, 1, 0, 1 / 3], abs=0.04)
    assert "Exchange" not in physical_plan(similarity_df)


def test_empty_input(spark):
    assert with_fingerprints(make_text_df(spark, [])).collect() == []
