"""Tests for SimHash fingerprints, the pigeonhole join and grouping, checked against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from fieldgrant.llm.queries import simhash_groups
from fieldgrant.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    simhash,
)
from tests.llm.corpora import (
    make_text_df,
    prose,
    sample_rows,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.tables import collect_sorted_rows

ALL_BITS = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = (
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    )
    return int("".join(bits) or "0", 2)


def reference_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    }


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one TWO",
        "a b c d",
        "É\xa0é x\x1fy\vz 😀 a a a a",
        prose(1, 300),
    ],
)
def test_simhash_matches_reference_on_edge_cases(text):
    assert simhash(text.encode(), 3) & ALL_BITS == reference_simhash(text)


def reference_groups(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    edges = reference_pairs(component_ids, 2)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return sorted(
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints.items()
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows(sample_data)]
    assert collect_sorted_rows(simhash_groups(spark, sample_data)) == reference_groups(
        rows
    )


def test_near_duplicates_are_grouped_transitively(shuffling_spark, tmp_path):
    words = prose(0, 1400).split()
    rows = [
        (37 * step % 400, " ".join(words[step : step + 1000])) for step in range(400)
    ]
    groups = collect_sorted_rows(
        simhash_groups(shuffling_spark, write_corpus(tmp_path, table(rows)))
    )
    assert groups == reference_groups(rows)
    fingerprints = [int(fingerprint, 16) for _, fingerprint, _ in groups]
    assert (
        max(
            (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count()
            for doc_id, _, root_id in groups
        )
        > 4
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(0, 1), (2, 16), (3, 256)])
def test_oversized_buckets_are_split_without_losing_pairs(
    shuffling_spark, distance, max_bucket
):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    noisy_bits = [63, *rng.sample(range(63), 13)]
    clustered = {
        centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, n % 6))
        for n in range(900)
    }
    uniform = {rng.getrandbits(64) for _ in range(200)}
    fingerprints = {value - (value >> 63 << 64) for value in clustered | uniform}
    df = shuffling_spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    assert set(
        collect_sorted_rows(find_near_duplicate_pairs(df, distance, max_bucket))
    ) == reference_pairs(fingerprints, distance)


LONG_TEXT = prose(0, 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, LONG_TEXT),
    (5, f"{LONG_TEXT.upper()} "),
    (6, prose(6, 40)),
    (6, prose(6, 40)),
    (6, prose(7, 40)),
    (None, prose(6, 40)),
    (None, prose(8, 40)),
]


def test_grouping_handles_null_long_and_duplicate_rows(spark):
    groups_df = group_near_duplicates(
        with_clashing_columns(make_text_df(spark, EDGE_CASE_ROWS), "fingerprint")
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (None, None),
        (None, 6),
        *[(doc_id, 1) for doc_id in (1, 2, 3)],
        (4, 4),
        (5, 4),
        *[(6, 6)] * 3,
    ]


def test_deduplication_keeps_one_row_per_group(shuffling_spark):
    docs_df = with_clashing_columns(make_text_df(shuffling_spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        map(
            EDGE_CASE_ROWS.index, collect_sorted_rows(deduplicated_df, "doc_id", "text")
        )
    ) == [0, 3, 5, 7, 9]


def test_tie_break_on_duplicate_ids_is_independent_of_row_order(spark):
    text = prose(0, 40)
    rows = [
        (1, variant, {"source": source})
        for variant in (text, text.upper())
        for source in "abc"
    ]
    rows += [(2, text, None), (3, prose(3, 40), None)]
    schema = "doc_id long, text string, tags map<string, string>"
    forward_df, reversed_df = (
        drop_near_duplicates(
            spark.createDataFrame(ordered_rows, schema).coalesce(1)
        ).sort("doc_id")
        for ordered_rows in (rows, rows[::-1])
    )
    assert [row.doc_id for row in forward_df.collect()] == [1, 3]
    assert forward_df.collect() == reversed_df.collect()


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_text_df(spark, [])).isEmpty()
