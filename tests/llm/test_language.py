"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from fieldgrant.llm import language
from fieldgrant.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from fieldgrant.llm.queries import language_predictions
from tests.llm.corpora import (
    CLASHING_NAMES,
    SYLLABLES,
    make_text_df,
    prose,
    sample_rows,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.tables import collect_sorted_rows

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "ich ost urg eck alf sch".split(),
    "cc": list("山川田木火水"),
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 200, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(9)
    ]
    rows += [(None, "dd"), ("123", "dd"), ("no label", None), rows[0]]
    return train_language_model(
        with_clashing_columns(make_labelled_df(spark, rows), "draw", "word")
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows(sample_data)}
    rows = language_predictions(spark, sample_data).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(labels)
    ]
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = ["bb" if is_held_out(doc_id) else "aa" for doc_id in range(30)]
    docs = table(
        (doc_id, prose(doc_id, 50, SYLLABLES_BY_LANGUAGE[lang]))
        for doc_id, lang in enumerate(labels)
    )
    data_dir = write_corpus(tmp_path, docs.append_column("lang", pa.array(labels)))
    assert set(
        collect_sorted_rows(language_predictions(spark, data_dir), "lang_pred", "score")
    ) == {("aa", 1.0)}


def test_handles_null_non_alphabetic_unknown_language_long_and_duplicate_rows(
    spark, model
):
    assert sorted(model.dictionaries) == ["aa", "bb", "cc"]
    rows = [
        (None, prose(20, 30).upper()),
        (1, None),
        (2, ""),
        (3, "12 ² 😀 _"),
        (4, "ωχ ζψ φξ"),
    ]
    rows += [*[(5, prose(21, 30, SYLLABLES_BY_LANGUAGE["cc"]))] * 2]
    rows += [
        (6, f"{prose(22, 2_000)} {prose(23, 100_000, SYLLABLES_BY_LANGUAGE['bb'])}")
    ]
    predictions_df = identify_languages(
        with_clashing_columns(make_text_df(spark, rows), "score"), model
    )
    assert predictions_df.columns[2:] == [
        *CLASHING_NAMES,
        "score",
        "lang_pred",
        "rejected",
    ]
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (None, "aa", False),
        *[(doc_id, "und", True) for doc_id in (1, 2, 3)],
        (4, "aa", True),
        *[(5, "cc", False)] * 2,
        (6, "bb", False),
    ]


def reference_dictionary(texts):
    doc_freqs = Counter(
        word for text in set(texts) for word in set(text.lower().split())
    )
    return f" {' '.join(sorted(sorted(doc_freqs, reverse=True), key=doc_freqs.get))} ".encode()


def reference_prediction(text, dictionaries):
    """Return the predicted language and its margin, using a new compressor for each segment."""

    def compressed_size(data, dictionary):
        params = zstandard.ZstdCompressionParameters.from_level(
            6,
            source_size=2048,
            dict_size=len(dictionary),
            min_match=4,
            write_content_size=False,
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary + b"\n" * 8, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        return len(compressor.compress(data + bytes(40)))

    data = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""]).encode()
    segments = [data[offset : offset + 2048] for offset in range(0, len(data), 2048)]
    frame_overhead = min(
        compressed_size(b"", dictionary) for dictionary in dictionaries.values()
    )
    best, second, *_ = sorted(
        (
            sum(
                compressed_size(segment, dictionary) - frame_overhead
                for segment in segments
            ),
            lang,
        )
        for lang, dictionary in dictionaries.items()
    )
    return best[1], 1 - best[0] / second[0]


def test_dictionaries_and_margins_match_python_reference(spark, model):
    dictionaries = {
        lang: reference_dictionary(prose(seed, 200, syllables) for seed in range(9))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    }
    assert model.dictionaries == dictionaries
    mixed_texts = [
        f"{prose(i, 1 + 25 * i).upper()}, 42!\n{prose(i, 600 - 25 * i, SYLLABLES_BY_LANGUAGE['bb'])}"
        for i in range(24)
    ]
    expected = [reference_prediction(text, dictionaries) for text in mixed_texts]
    assert {score < 0.02 for _, score in expected} == {True, False}
    predictions_df = identify_languages(
        make_text_df(spark, list(enumerate(mixed_texts))), model
    )
    assert collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "score", "rejected"
    ) == [
        (doc_id, lang, score, score < 0.02)
        for doc_id, (lang, score) in enumerate(expected)
    ]


def test_breaks_ties_alphabetically_with_zero_margin():
    text = prose(0, 100)
    assert LanguageModel(dict.fromkeys(["zz", "yy"], text.encode())).predict(text) == (
        "yy",
        0,
    )


def test_enforces_sample_size_and_language_count_limits(spark, monkeypatch):
    labelled_df = make_labelled_df(
        spark, [(word, lang) for word in SYLLABLES for lang in ("aa", "bb")]
    )
    dictionaries = train_language_model(labelled_df, sample_documents=3).dictionaries
    assert [len(dictionary.split()) for dictionary in dictionaries.values()] == [3, 3]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(labelled_df)


def test_empty_inputs(spark, model):
    assert identify_languages(make_text_df(spark, []), model).collect() == []
    assert train_language_model(make_labelled_df(spark, [])).predict("words") == (
        "und",
        0,
    )
