"""Tests for the source audit against Python and SQL references, plus count tree unit tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from fieldgrant.llm import divergence
from fieldgrant.llm.count_trees import CountForest
from fieldgrant.llm.divergence import audit_counts, audit_sources, count_terms, share
from fieldgrant.llm.queries import source_divergence
from tests.llm.corpora import prose, run_reference_sql, with_clashing_columns
from tests.tables import collect_sorted_rows

SCHEMA = "lang string, source string, text string"


def shares(counts, terms):
    smoothed_total = sum(counts[term] + 1 for term in terms)
    return {term: 1 + 10**9 * (counts[term] + 1) // smoothed_total for term in terms}


def cost(p, q):
    return (p - q) ** 2 // q


def brute_force(rows, top_terms=200):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([cell or "" for cell in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    result = []
    for lang, sources in counts.items():
        terms = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3]
        q = shares(sum(sources.values(), Counter()), terms)
        shares_by_source = {
            source: shares(term_counts, terms)
            for source, term_counts in sources.items()
        }
        for source, p in shares_by_source.items():
            other_shares = {
                name: other
                for name, other in shares_by_source.items()
                if name != source
            }
            pair_scores = {
                name: sum(cost(p[t], other_shares[name][t]) for t in terms)
                for name in other_shares
            }
            term_scores = {
                t: cost(p[t], q[t]) for t in terms if sources[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[
                    :limit
                ]
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(result)


@pytest.mark.parametrize("terms", [0, 1, 2, 5, 64, 1000])
def test_leaf_pairs_returns_each_count_pair_once_with_its_frequency(terms):
    counts = np.random.default_rng(terms).poisson([[0.3], [2], [0]], (3, terms))
    forest = CountForest(counts)
    for left, right in [(0, 1), (1, 0), (1, 1), (0, 2), (2, 2)]:
        left_leaf_ids, right_leaf_ids, frequencies = forest.leaf_pairs(left, right)
        expected = Counter(zip(counts[left], counts[right], strict=True))
        actual = zip(
            forest.leaves[left_leaf_ids],
            forest.leaves[right_leaf_ids],
            frequencies,
            strict=True,
        )
        assert sorted(actual) == sorted(
            (*pair, n) for pair, n in expected.items() if any(pair)
        )


def test_deduplicates_identical_subtrees():
    pattern = np.tile([3, 0, 1, 1], 1 << 14)
    assert (
        len(CountForest(np.array([pattern] * 20)))
        == len(CountForest(pattern[None]))
        < 40
    )


def test_sample_corpus_audit_matches_reference_sql(spark, sample_data):
    expected = run_reference_sql("source_divergence", sample_data)
    assert collect_sorted_rows(source_divergence(spark, sample_data)) == expected


def test_matches_brute_force_with_many_tiles_source_skew_and_edge_cases(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(divergence, "SEGMENT_TERMS", 400)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 3)
    rng = random.Random(0)
    sources = ["hot"] * 5 + [None, "", *"abcdefg"]
    rows = [
        (rng.choice(["x", None]), rng.choice(sources), prose(n, 30)) for n in range(200)
    ]
    rows += [
        ("x", "silent", None),
        ("x", "digits", "1 2_3"),
        ("x", "long", prose(0, 100_000)),
    ]
    rows += [("y", "twins", "ÉTÉ été Été 😀 ￮ a\0B c")] * 3 + [("y", "other", "A")]
    rows += [
        ("wordless", "a", "once"),
        ("wordless", "b", ""),
        *[("alone", "a", "ba")] * 3,
    ]
    docs_df = with_clashing_columns(
        shuffling_spark.createDataFrame(rows, SCHEMA), "term", "item", "rank"
    )
    assert collect_sorted_rows(audit_sources(docs_df, top_terms=7)) == brute_force(
        rows, top_terms=7
    )


def test_share_is_exact_for_large_counts(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**15]
    counts_df = spark.createDataFrame([(count,) for count in counts], "count long")
    actual = collect_sorted_rows(
        counts_df, "count", share(col("count"), 3 * col("count") + 7)
    )
    assert actual == [
        (count, 1 + 10**9 * (count + 1) // (3 * count + 7)) for count in counts
    ]


def test_empty_input(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_audit_of_appended_batch_counts_matches_full_audit(spark, tmp_path):
    rows = [("x", "abc"[n % 3], prose(n, 30)) for n in range(40)]
    # This term reaches the minimum document frequency only when the batches are combined.
    rows += [("x", "a", "borderline")] * 3 + [("x", "silent", None)]
    for batch in (rows[::2], rows[1::2], []):
        counts_df = count_terms(spark.createDataFrame(batch, SCHEMA))
        counts_df.write.mode("append").parquet(str(tmp_path / "counts"))
    assert collect_sorted_rows(
        audit_counts(spark.read.parquet(str(tmp_path / "counts")))
    ) == brute_force(rows)
