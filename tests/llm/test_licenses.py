"""Tests for the license scan against injected notices and a brute-force search."""

import random
import re
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import DataFrame

from fieldgrant.llm import licenses
from fieldgrant.llm.license_templates import NOTICES
from fieldgrant.llm.licenses import LshConfig, scan_licenses
from fieldgrant.llm.queries import license_scan
from fieldgrant.workspace import materialize
from tests.llm.corpora import (
    make_text_df,
    physical_plan,
    prose,
    sample_rows,
    with_clashing_columns,
)
from tests.tables import collect_sorted_rows

SAMPLE_LINES = {
    "gnu general public license version 3": "GPL-3.0",
    "all rights reserved": "LicenseRef-All-Rights-Reserved",
    "under the mit license": "MIT",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "apache license version 2 0": "Apache-2.0",
}


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_sample_corpus_scan_is_exact_and_avoids_python_udfs(
    spark, sample_data, monkeypatch
):
    plans = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(licenses, "materialize", materialize_spy)
    expected = []
    for row in sample_rows(sample_data):
        text = f" {' '.join(split_words(row['text']))} "
        license_names = sorted(
            name for line, name in SAMPLE_LINES.items() if f" {line} " in text
        )
        expected.append((row["doc_id"], license_names))
    result_df = materialize_spy(license_scan(spark, sample_data))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == sorted(expected)
    assert {name for _, license_names in expected for name in license_names} == set(
        SAMPLE_LINES.values()
    )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|NestedLoop", "".join(plans))


def test_distinguishes_each_notice_from_similar_licenses(spark):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    notices += [(name, f"// SPDX-License-Identifier: {name}") for name in NOTICES]
    texts = [
        f"{prose(n, n % 7)}\n{text} {prose(-n, n % 3)}"
        for n, (_, text) in enumerate(notices)
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_text_df(spark, enumerate(texts))), "doc_id", "licenses"
    )
    assert actual == [(n, [name]) for n, (name, _) in enumerate(notices)]


def test_near_matches_return_correct_license_or_none(spark):
    header = (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU {}General Public License as published by the Free Software Foundation; either "
        "version {}, or (at your option) any later version."
    )
    cases = {
        "GNU General Public License, version 1": ["GPL-1.0"],
        header.format("", "1"): ["GPL-1.0"],
        header.format("Library ", "2 of the License"): ["LGPL-2.0"],
        header.format("Lesser ", "2.1 of the License"): ["LGPL-2.1"],
        "SPDX-License-Identifier: LGPL-2.0": ["LGPL-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: EPL-2.0": ["EPL-2.0"],
        "MIT License\n\nCopyright (c) by somebody made up": ["MIT"],
        "It comes under GPLv3.": ["GPL-3.0"],
        "LGPLv2.1 or the Affero GPL v3": ["AGPL-3.0", "LGPL-2.1"],
        "Photo: CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
        # These versions do not exist.
        header.format("", "4 of the License"): [],
        header.format("Tiny ", "3 of the License"): [],
        "GNU General Public License, version 2.5": [],
        NOTICES["Apache-2.0"][-1].replace("2.0", "3.0"): [],
        "SPDX-License-Identifier: CC-BY-NC-SA-5.0": [],
    }
    result_df = scan_licenses(make_text_df(spark, enumerate(cases)))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == list(
        enumerate(cases.values())
    )


def test_detects_two_word_notice_at_every_offset(spark):
    texts = [f"{prose(n, n % 5)} MIT License {prose(-n, n % 7)}" for n in range(300)]
    actual = collect_sorted_rows(
        scan_licenses(make_text_df(spark, enumerate(texts))), "doc_id", "matches"
    )
    assert actual == [(n, [(n % 5, "MIT", 1.0)]) for n in range(300)]


def test_detects_adjacent_notices_when_one_template_contains_the_other(spark):
    texts, expected = [], []
    for names in permutations(["BSD-3-Clause", "BSD-2-Clause"]):
        for gap in (0, 1, 5, 12, 30, 200):
            prefix = f"{NOTICES[names[0]][1]} {prose(gap, gap)}"
            matches = [(0, names[0], 1.0), (len(split_words(prefix)), names[1], 1.0)]
            expected.append((len(texts), sorted(names), matches))
            texts.append(f"{prefix} {NOTICES[names[1]][1]}")
    assert (
        collect_sorted_rows(scan_licenses(make_text_df(spark, enumerate(texts))))
        == expected
    )


def test_reports_each_notice_occurrence_once(spark):
    offsets_by_text = {
        "All rights reserved. " * 5000: list(range(0, 15_000, 3)),
        "All rights reserved. Some rights reserved.": [0],
        f"under the under the MIT License {prose(0, 56)} under the MIT License": [
            2,
            62,
        ],
    }
    result_df = scan_licenses(make_text_df(spark, enumerate(offsets_by_text)))
    assert collect_sorted_rows(result_df, "doc_id", "matches.first_word") == list(
        enumerate(offsets_by_text.values())
    )


@pytest.mark.parametrize("size", range(1, 17))
def test_lsh_overlap_and_recall_guarantees_hold_with_missing_shingles(size):
    config = LshConfig()
    for missing in combinations(range(size), config.tolerated(size)):
        present = set(range(size)) - set(missing)
        for offset in range(config.stride):
            starts = range(offset - config.window, size, config.stride)
            max_overlap = max(
                len(present & {*range(start, start + config.window)})
                for start in starts
            )
            assert max_overlap >= config.shared(size)
    miss_probability = (1 - config.least_jaccard(size) ** config.rows) ** config.bands(
        size
    )
    assert 1 - miss_probability >= config.min_recall


def test_edited_notices_match_brute_force_without_broadcasting_index(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_BANDS", 0)
    rng = random.Random(0)
    templates = {
        f"L{size}": [f"t{size}x{pos}" for pos in range(size)] for size in (3, 6, 11, 40)
    }
    docs, expected = [], []
    for doc_id in range(240):
        name = rng.choice(list(templates))
        words = list(templates[name])
        for _ in range(rng.randint(0, 1 + len(words) // 8)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        docs.append(
            (
                doc_id,
                f"{prose(doc_id, doc_id % 9)} {' '.join(words)} {prose(-doc_id, 5)}",
            )
        )
        template_shingles = set(pairwise(templates[name]))
        expected.append(
            (
                doc_id,
                [name]
                * (
                    5 * len(template_shingles & set(pairwise(words)))
                    >= 4 * len(template_shingles)
                ),
            )
        )
    rows = [(name, " ".join(words)) for name, words in templates.items()]
    rows += [rows[0], (None, "ba ke"), ("Short", "edit"), ("Null", None)]
    templates_df = with_clashing_columns(
        shuffling_spark.createDataFrame(rows, "license string, text string")
    )
    result_df = scan_licenses(make_text_df(shuffling_spark, docs), templates_df)
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == expected
    assert 100 < sum(len(names) for _, names in expected) < 230


def test_handles_null_long_and_duplicate_rows(spark):
    dual_license = "UNDER THE MIT LICENSE or the Apache License, Version 2.0"
    rows = [
        (None, "under the MIT license"),
        (1, None),
        (2, ""),
        (3, "MIT"),
        (4, dual_license),
        (4, dual_license),
    ]
    rows += [(4, "nothing here"), (5, f"{prose(5, 200_000)} under the MIT License")]
    result_df = scan_licenses(
        with_clashing_columns(make_text_df(spark, rows), "matches", "licenses")
    )
    assert collect_sorted_rows(result_df, "doc_id", "matches") == [
        (None, [(0, "MIT", 1.0)]),
        *[(doc_id, []) for doc_id in (1, 2, 3, 4)],
        *[(4, [(0, "MIT", 1.0), (6, "Apache-2.0", 1.0)])] * 2,
        (5, [(200_000, "MIT", 1.0)]),
    ]


def test_empty_inputs(spark):
    assert scan_licenses(make_text_df(spark, [])).isEmpty()
    empty_templates_df = spark.createDataFrame([], "license string, text string")
    assert collect_sorted_rows(
        scan_licenses(make_text_df(spark, [(1, "a b c")]), empty_templates_df)
    ) == [(1, [], [])]
