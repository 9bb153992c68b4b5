"""Tests for benchmark decontamination against reference SQL and hand-computed cases."""

import random

from fieldgrant.llm import decontamination, shingle_filter
from fieldgrant.llm.decontamination import drop_contaminated, find_contamination
from fieldgrant.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    make_text_df,
    prose,
    run_reference_sql,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.tables import collect_sorted_rows


def numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_report_matches_reference_sql(spark, sample_data):
    report = collect_sorted_rows(benchmark_contamination(spark, sample_data))
    assert report == run_reference_sql("benchmark_contamination", sample_data)
    assert any(row[-1] for row in report)


def test_small_vocabulary_with_saturated_filter_and_broadcast_disabled(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shingle_filter, "MAX_ADDRESS_BITS", 6)
    rng = random.Random(0)

    def random_text(num_words):
        return "".join(
            rng.choices(["a ", "A_", "b, ", "É-", "é\n"], [8, 8, 4, 1, 1], k=num_words)
        )

    items = [
        (item_id, random_text(rng.choice([3, 4, 5, 8, 12, 13, 14, 30])))
        for item_id in range(25)
    ]
    docs = table((doc_id, random_text(rng.randrange(120))) for doc_id in range(150))
    data_dir = write_corpus(tmp_path, docs, [*items, (25, "É"), (26, "é b")])
    report = collect_sorted_rows(benchmark_contamination(shuffling_spark, data_dir))
    assert report == run_reference_sql("benchmark_contamination", data_dir)


ITEMS = [
    (2, numbered_words(0, 20)),
    (2, numbered_words(0, 20)),
    (10, numbered_words(5, 18)),
    (11, None),
    (12, "?!"),
]
ITEMS += [(None, "nameless item")]
DOCS = [
    (None, numbered_words(0, 13)),
    (1, None),
    (2, ""),
    (3, numbered_words(0, 12)),
    (4, f"{numbered_words(0, 13).upper()} {prose(4, 247)}"),
    (5, f"{numbered_words(0, 13)} {prose(5, 248)}"),
    (6, f"x {numbered_words(0, 20).replace(' ', '_')} y {numbered_words(7, 20)}"),
    (6, f"x {numbered_words(0, 20).replace(' ', '_')} y {numbered_words(7, 20)}"),
    (7, f"{prose(7, 200_000)} Nameless, item"),
]


def test_find_contamination_windows_spans_threshold_and_edge_cases(spark):
    docs_df = with_clashing_columns(make_text_df(spark, DOCS))
    benchmark_df = with_clashing_columns(make_text_df(spark, ITEMS, "item_id"))
    assert collect_sorted_rows(find_contamination(docs_df, benchmark_df)) == [
        (None, 13, 13, [2], [(0, 13)], True),
        (1, 0, 0, [], [], False),
        (2, 0, 0, [], [], False),
        (3, 12, 0, [], [], False),
        (4, 260, 13, [2], [(0, 13)], True),
        (5, 261, 13, [2], [(0, 13)], False),
        *[(6, 35, 33, [2, 10], [(1, 21), (22, 35)], True)] * 2,
        (7, 200_002, 2, [], [(200_000, 200_002)], False),
    ]


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs_df = with_clashing_columns(make_text_df(spark, DOCS))
    clean_df = drop_contaminated(docs_df, make_text_df(spark, ITEMS, "item_id"))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (2,), (3,), (5,), (7,)]


def test_passage_shared_by_many_documents_is_matched_once(spark, monkeypatch):
    original_verify = decontamination._verified_matches
    match_dfs = []

    def verify_spy(*args):
        match_dfs.append(original_verify(*args))
        return match_dfs[-1]

    monkeypatch.setattr(decontamination, "_verified_matches", verify_spy)
    docs_df = make_text_df(
        spark,
        [(doc_id, f"{'x ' * doc_id}{numbered_words(0, 13)}") for doc_id in range(50)],
    )
    report_df = find_contamination(
        docs_df, make_text_df(spark, [(1, numbered_words(0, 13))], "item_id")
    )
    assert collect_sorted_rows(report_df, "doc_id", "spans") == [
        (doc_id, [(doc_id, doc_id + 13)]) for doc_id in range(50)
    ]
    assert match_dfs[0].count() == 1


def test_merges_adjacent_spans_only_within_a_document(spark):
    benchmark_df = make_text_df(spark, [(1, "a b"), (2, "c d")], "item_id")
    docs_df = spark.createDataFrame(table([(1, "a b c d"), (2, "c d x a b")])).coalesce(
        1
    )
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_ids", "spans"
    ) == [
        (1, [1, 2], [(0, 4)]),
        (2, [1, 2], [(0, 2), (3, 5)]),
    ]


def test_empty_inputs(spark):
    assert find_contamination(
        make_text_df(spark, []), make_text_df(spark, ITEMS, "item_id")
    ).isEmpty()
    report_df = find_contamination(
        make_text_df(spark, [(1, "a b")]), make_text_df(spark, [], "item_id")
    )
    assert collect_sorted_rows(report_df) == [(1, 2, 0, [], [], False)]


def test_overlapping_windows_match_brute_force(spark):
    rng = random.Random(1)
    items = [rng.choices("ab", [5, 1], k=size) for size in (9, 12, 13, 14, 30, 30)]
    docs = [rng.choices("abc", [20, 4, 1], k=rng.randrange(150)) for _ in range(100)]
    expected = []
    for doc_id, words in enumerate(docs):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(items):
            size = min(len(item), 13)
            windows = [
                item[start : start + size] for start in range(len(item) - size + 1)
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + size] in windows
            ):
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
        expected.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    doc_rows, benchmark_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (docs, items)
    )
    report_df = find_contamination(
        make_text_df(spark, doc_rows), make_text_df(spark, benchmark_rows, "item_id")
    )
    assert (
        collect_sorted_rows(report_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )
