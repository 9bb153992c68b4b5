"""End-to-end tests of the five pipeline stages, on a synthetic corpus with a case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldgrant.workspace import materialize
from tests.llm.corpora import CLASHING_NAMES, prose, table, write_corpus
from tests.tables import collect_sorted_rows

OTHER_SYLLABLES = "ich ost urg eck alf sch".split()
PASSAGE = prose(100, 60)
QUESTION = prose(101, 30)
LONG = prose(102, 50_000)

DIRTY_DOCS = [
    (None, prose(103, 40)),
    (20, None),
    (21, ""),
    (22, "ωχ ζψ φξ"),
    *[(doc_id, f"{prose(doc_id, 40)}\n{PASSAGE}") for doc_id in (30, 31, 32)],
    (40, LONG),
    (41, f"{LONG} ba"),
    *[(42, prose(42, 40))] * 2,
    (50, f"{prose(50, 40)} {QUESTION}"),
]
CLEAN_DOCS = [
    (doc_id, prose(doc_id, 200, *[OTHER_SYLLABLES] * (doc_id % 2)))
    for doc_id in range(10)
]


def documents(rows):
    docs = table(rows)
    languages = [
        None if doc_id == 30 else "bb" if doc_id in range(1, 10, 2) else "aa"
        for doc_id, _ in rows
    ]
    docs = docs.append_column("lang", pa.array(languages, pa.string()))
    lengths = [None if text is None else len(text) for _, text in rows]
    docs = docs.append_column("n_chars", pa.array(lengths, pa.int64()))
    for name in (*CLASHING_NAMES, "score", "rejected", "n_lines", "sequence_id"):
        docs = docs.append_column(name, pa.array(["kept"] * len(rows), pa.string()))
    return docs


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_corpus(
        base_dir / "data", documents(CLEAN_DOCS + DIRTY_DOCS), [(1, QUESTION)]
    )
    corpus_pipeline.run(spark, data_dir, str(base_dir / "out"))
    return data_dir, str(base_dir / "out")


def test_each_stage_consumes_previous_stage_output(spark, finished):
    stage_dirs = (f"{finished[1]}/{name}" for name, _ in corpus_pipeline.STAGES)
    *filtered_dfs, packed_df = map(spark.read.parquet, stage_dirs)
    retained_ids = [None, *range(10), 30, 31, 32, 40]
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        for docs_df in filtered_dfs
    ] == [
        [*retained_ids, 41, 42, 42, 50],
        [*retained_ids, 41, 42, 42, 50],
        [*retained_ids, 42, 50],
        [*retained_ids, 42],
    ]
    for docs_df in filtered_dfs:
        assert docs_df.columns == documents([]).column_names
        assert set(docs_df.first()[4:]) == {"kept"}
    expected_texts = [prose(30, 40), prose(31, 40), f"{prose(32, 40)}\n{PASSAGE}"]
    deduplicated_df = filtered_dfs[-1].filter("doc_id BETWEEN 30 AND 32")
    assert collect_sorted_rows(deduplicated_df, "text", "n_chars") == sorted(
        (text, len(text)) for text in expected_texts
    )
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(filtered_dfs[-1], "doc_id")
    assert packed_df.filter(
        "octet_length(ids) != 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_run_resumes_after_last_completed_stage(spark, finished, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a finished stage was run again")

    stages = [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES[:-1]]
    stages.append(("count", lambda _, docs_df, __: docs_df.groupBy().count()))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert collect_sorted_rows(corpus_pipeline.run(spark, *finished)) == [(16,)]


@pytest.mark.parametrize(
    ("name", "key"), [("documents", "doc_id"), ("benchmark", "item_id")]
)
def test_rejects_stale_stage_output_when_input_changes(
    spark, tmp_path, monkeypatch, name, key
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda _, docs_df, __: docs_df)]
    )
    data_dir = write_corpus(tmp_path / "data", documents(CLEAN_DOCS))
    output_dir = str(tmp_path / "out")
    corpus_pipeline.run(spark, data_dir, output_dir)
    pq.write_table(table([(1, QUESTION)], key), f"{data_dir}/{name}.parquet")
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, data_dir, output_dir)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, documents([]))).isEmpty()


def test_deduplication_keeps_one_intact_copy(shuffling_spark, tmp_path):
    story = f"Chapter one\n{PASSAGE}\nThe end"
    rows = [
        (2, story),
        (4, story),
        (6, story),
        (3, f"A poem\nof short lines\n{PASSAGE}"),
    ]
    data_dir = write_corpus(tmp_path, documents(rows))
    docs_df = shuffling_spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.keep_one_per_group,
    ):
        docs_df = materialize(stage(shuffling_spark, docs_df, data_dir))
    assert collect_sorted_rows(docs_df, "doc_id", "text") == [
        (3, "A poem\nof short lines"),
        (6, story),
    ]


def test_rejects_corpus_without_language_labels(spark, tmp_path):
    with pytest.raises(ValueError, match="no text has a lang"):
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents([(30, PASSAGE)])))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", []),
        ("line_dedup", [1, 2, 3]),
        ("simhash_near_dedup", [1]),
        ("benchmark_decontamination", [1, 2, 3]),
        ("best_fit_packing", [1, 2, 3]),
    ],
)
def test_each_stage_handles_null_and_empty_text(spark, tmp_path, name, kept):
    data_dir = write_corpus(
        tmp_path, documents([(1, None), (2, ""), (3, "")]), [(1, QUESTION)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == kept
