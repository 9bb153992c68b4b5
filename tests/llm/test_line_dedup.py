"""Tests for line-level deduplication across documents."""

import random
from collections import Counter

import pytest

from fieldgrant import workspace
from fieldgrant.llm import corpus
from fieldgrant.llm.line_dedup import drop_repeated_lines
from fieldgrant.llm.queries import line_dedup
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_text_df,
    prose,
    run_reference_sql,
    with_clashing_columns,
)
from tests.tables import collect_sorted_rows

FOOTER = "Write to us for a free catalogue"


def run_line_dedup(spark, rows):
    result_df = drop_repeated_lines(make_text_df(spark, rows))
    return collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_dropped")


def test_report_matches_reference_sql(spark, sample_data):
    assert collect_sorted_rows(line_dedup(spark, sample_data)) == run_reference_sql(
        "line_dedup", sample_data
    )


def test_compares_lines_after_trimming_and_ascii_only_lowercasing(spark):
    min_length_line = "é" * 20
    short_line = "😀" * 19
    infrequent_line = "this line is in two documents"
    rows = [
        (1, f" \t{FOOTER.upper()}\r\nown\n{min_length_line}\n{short_line}\n{FOOTER}\n"),
        (
            2,
            f"{infrequent_line}\n{infrequent_line}\n{FOOTER}\n{min_length_line}\n{short_line}",
        ),
        (3, f"{min_length_line.upper()}\n\xa0{FOOTER}\n{infrequent_line}"),
        (9, f"{FOOTER}\n{min_length_line}\n{short_line}\n{FOOTER}"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, f"own\n{short_line}\n", 6, 3),
        (2, f"{infrequent_line}\n{infrequent_line}\n{short_line}", 5, 2),
        (3, rows[2][1], 3, 0),
        (9, rows[3][1], 4, 0),
    ]


def test_handles_null_texts_null_ids_and_duplicate_rows(spark):
    infrequent_line = "a line that only two ids and a null share"
    rows = [
        (1, None),
        (2, ""),
        (3, infrequent_line),
        (3, infrequent_line),
        (4, infrequent_line),
        (None, infrequent_line),
    ]
    rows += [(5, FOOTER), (5, FOOTER), (5, f"x\n{FOOTER}")]
    rows += [(6, FOOTER), (7, FOOTER), (None, FOOTER)]
    assert run_line_dedup(spark, rows) == [
        (None, "", 1, 1),
        (None, infrequent_line, 1, 0),
        (1, None, 1, 0),
        (2, "", 1, 0),
        *[(3, infrequent_line, 1, 0)] * 2,
        (4, infrequent_line, 1, 0),
        *[(5, "", 1, 1)] * 2,
        (5, "x", 2, 1),
        (6, "", 1, 1),
        (7, FOOTER, 1, 0),
    ]


def test_line_in_every_document_and_long_text_with_broadcast_disabled(shuffling_spark):
    rows = [(doc_id, f"{prose(doc_id, 8)}\n{FOOTER}") for doc_id in range(1, 500)]
    result = run_line_dedup(shuffling_spark, [(0, f"{FOOTER}\nx\n" * 100_000), *rows])
    assert result[0] == (0, "x\n" * 100_000, 200_001, 100_000)
    assert result[1:-1] == [
        (doc_id, prose(doc_id, 8), 2, 1) for doc_id in range(1, 499)
    ]


@pytest.mark.parametrize("max_marked", [0, 1000])
def test_report_is_identical_when_shuffling_all_or_only_marked_documents(
    shuffling_spark, sample_data, monkeypatch, max_marked
):
    monkeypatch.setattr(corpus, "MAX_MARKED", max_marked)
    report = collect_sorted_rows(line_dedup(shuffling_spark, sample_data))
    assert report == run_reference_sql("line_dedup", sample_data)


def test_does_not_broadcast_large_compressible_position_arrays(spark):
    result_df = drop_repeated_lines(
        make_text_df(spark, enumerate([f"{FOOTER}\n" * 2000] * 50))
    )
    assert collect_sorted_rows(result_df, "n_dropped") == [(0,), *[(2000,)] * 49]
    plan = result_df._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [node for node in plan if "Join" in node and "_found" in node]
    assert joins and not any("Broadcast" in join for join in joins)


def test_output_file_count_does_not_grow_with_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "steps"))
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8 * cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(doc_id, f"{FOOTER} {doc_id // 3}") for doc_id in range(900)]
    make_text_df(session, rows).write.parquet(str(tmp_path / "documents.parquet"))

    line_dedup(session, str(tmp_path)).write.parquet(str(tmp_path / "report"))

    assert (
        max(Counter(file.parent for file in tmp_path.rglob("part-*")).values()) <= cores
    )
    report = collect_sorted_rows(
        session.read.parquet(str(tmp_path / "report")), "doc_id", "n_dropped"
    )
    assert report == [(doc_id, int(doc_id % 3 < 2)) for doc_id in range(900)]


def test_deduplicates_when_frequent_lines_exceed_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    make_unique_line = "a line that only document {} has".format
    rows = [(n, f"{make_unique_line(n)}\n{FOOTER} {n // 3}") for n in range(1500)]
    expected = [
        (n, make_unique_line(n), 2, 1) if n % 3 < 2 else (n, text, 2, 0)
        for n, text in rows
    ]
    assert run_line_dedup(session, rows) == expected


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    docs_df = with_clashing_columns(
        make_text_df(spark, enumerate([FOOTER] * 3)), "N_LINES"
    )
    row = drop_repeated_lines(docs_df).orderBy("doc_id").first().asDict()
    passthrough_values = dict.fromkeys(CLASHING_NAMES, "kept")
    assert row == {
        "doc_id": 0,
        "text": "",
        **passthrough_values,
        "n_lines": 1,
        "n_dropped": 1,
    }


def test_empty_input(spark):
    assert run_line_dedup(spark, []) == []


def test_random_line_variants_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [prose(n, n % 9) for n in range(150)]
    transforms = [str, str.upper, " {}\r".format, "É{}".format, "é{}".format]
    docs = [
        [rng.choice(transforms)(rng.choice(line_pool)) for _ in range(1 + n % 7)]
        for n in range(200)
    ]

    def normalize(line):
        return line.encode().strip().lower().decode()

    def should_keep(line, doc_id):
        matching_doc_ids = [
            n
            for n, lines in enumerate(docs)
            if normalize(line) in map(normalize, lines)
        ]
        return (
            len(normalize(line)) < 20
            or len(matching_doc_ids) < 3
            or doc_id == matching_doc_ids[-1]
        )

    expected = []
    for doc_id, lines in enumerate(docs):
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert run_line_dedup(spark, enumerate(map("\n".join, docs))) == expected
