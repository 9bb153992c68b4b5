"""Tests for raw file ingestion. All file contents, including malformed records, are synthetic."""

import os
import random
from pathlib import Path

import pytest

from fieldgrant.plans import operational
from fieldgrant.plans.staging.intake import (
    ingest_files,
    read_ingested_cells,
    read_salvaged_lines,
)
from fieldgrant.sources.files import read_records
from fieldgrant.sources.framing import Framing
from fieldgrant.sources.ledger import ChangedInputError
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import csv_record, collect_sorted_rows


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def write_file(path: Path, text: str, age: int) -> None:
    path.write_bytes(text.encode())
    os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_multiline_records_stay_intact_across_blocks(
    shuffling_spark, inbox, ending
):
    rng = random.Random(1)

    def make_random_cell() -> str:
        return "".join(
            rng.choices(["a", "ñ", ",", '"', "\n", "\r\n"], k=rng.randrange(7))
        )

    records = [csv_record([make_random_cell(), make_random_cell()]) for _ in range(300)]
    records += [csv_record(["longer than\na block\n" * 90, "x"])]
    records += ['a 5" pipe,stray quote', "last,one"]
    write_file(inbox / "sheet.csv", ending.join(['\N{BOM}"A\nB",C', *records]), age=0)
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    actual = collect_sorted_rows(
        read_records(session, str(inbox)), "position", "header", "line"
    )
    assert actual == [
        (position, '"A\nB",C', line) for position, line in enumerate(records, start=1)
    ]


def test_explicit_record_separator_ignores_quotes(spark, inbox):
    lines = ['1,"two\nlines"', '2,"never closed', "3,unharmed"]
    write_file(inbox / "sheet.csv", "\r\n".join(["N,TEXT", *lines, ""]), age=0)
    assert collect_sorted_rows(read_records(spark, str(inbox), "\r\n"), "line") == [
        (line,) for line in lines
    ]


def test_ingestion_appends_new_skips_unchanged_and_replaces_modified_files(
    spark, inbox, warehouse_dir
):
    warehouse = Warehouse(spark, warehouse_dir)
    write_file(
        inbox / "z.csv", 'ID,NOTE\nA,"one\ntwo, three\nfour"\nshort\nB,\nB,\n', age=9
    )
    write_file(inbox / "a.csv", "ID\nC\n", age=8)
    write_file(inbox / "m.csv", "ONLY,HEAD\n", age=7)
    for _ in range(2):
        files_df = ingest_files(warehouse, str(inbox), "PLANTAS")
    assert warehouse.version == 1
    assert collect_sorted_rows(files_df, "records", "malformed") == [
        (0, 0),
        (1, 0),
        (4, 1),
    ]
    assert collect_sorted_rows(
        warehouse.read("quarantine_files"), "position", "line"
    ) == [(2, "short")]
    assert collect_sorted_rows(read_ingested_cells(warehouse), "position", "cells") == [
        (1, ["A", "one\ntwo, three\nfour"]),
        (1, ["C"]),
        (2, None),
        (3, ["B", ""]),
        (4, ["B", ""]),
    ]

    write_file(inbox / "z.csv", "ID,NOTE\nD,new\nB,\n", age=20)
    files_df = ingest_files(warehouse, str(inbox), "PLANTAS")
    assert collect_sorted_rows(files_df, "records", "malformed") == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]
    records = collect_sorted_rows(
        warehouse.read("feed_records"), "record_id", "position", "line"
    )
    assert records == [(3, 2, "B,"), (5, 1, "C"), (6, 1, "D,new")]
    assert warehouse.read("quarantine_files").isEmpty()


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_modified_file_does_not_rewrite_folders_of_other_batches(
    request, session, inbox
):
    warehouse = Warehouse(
        request.getfixturevalue(session), str(inbox.with_name("almacén 1"))
    )
    tables = ("feed_records", "quarantine_files", "received_files")
    write_file(inbox / "early.csv", "ID,NOTE\nA,1\nshort\n", age=9)
    ingest_files(warehouse, str(inbox), "PLANTAS")
    first_batch_folders = {table: set(warehouse.folders(table)) for table in tables}
    write_file(inbox / "changing.csv", "ID,NOTE\nB,2\nbroken\nC,3\n", age=8)
    write_file(inbox / "neighbour.csv", "ID,NOTE\nD,4\n", age=7)
    ingest_files(warehouse, str(inbox), "PLANTAS")
    snapshot = warehouse.as_of(warehouse.version)

    write_file(inbox / "changing.csv", "ID,NOTE\nC,3\nE,5\n", age=6)
    files_df = ingest_files(warehouse, str(inbox), "PLANTAS")
    assert {
        t: {*warehouse.folders(t)} & {*snapshot.folders(t)} for t in tables
    } == first_batch_folders
    records = collect_sorted_rows(warehouse.read("feed_records"), "record_id", "line")
    assert records == [(1, "A,1"), (2, "short"), (5, "C,3"), (6, "D,4"), (8, "E,5")]
    assert collect_sorted_rows(warehouse.read("quarantine_files"), "line") == [
        ("short",)
    ]
    assert collect_sorted_rows(files_df, "records", "malformed") == [
        (1, 0),
        (2, 0),
        (2, 1),
    ]


def test_reingesting_loaded_file_accepts_new_rows_and_raises_on_modified_rows(
    spark, inbox, warehouse_dir
):
    def write_and_ingest(text: str) -> None:
        write_file(inbox / "sheet.csv", text, age=0)
        ingest_files(Warehouse(spark, warehouse_dir), str(inbox), "PLANTAS")

    for text in ("CEDULA\nA\n", "CEDULA\nB\nA\n"):
        write_and_ingest(text)
        report_df = operational.full_etl_run(spark, warehouse_dir, warehouse_dir)
    assert collect_sorted_rows(
        report_df.filter("program = 'TOTAL'"), "staged", "grants"
    ) == [(2, 2)]
    assert Warehouse(spark, warehouse_dir).read("beneficio").count() == 2
    with pytest.raises(ChangedInputError, match="has become a grant"):
        write_and_ingest("CEDULA\nB\nAA\n")


def parse_record_at(lines: list[str], start_index: int) -> tuple[list[str], int] | None:
    """Parse a CSV record character by character; return (cells, line count), or None if invalid."""
    cells, state = [""], "start"
    for line_count, raw_line in enumerate(lines[start_index:], start=1):
        line = raw_line.removesuffix("\r")
        for char in line:
            if state == "quoted" and char == '"':
                state = "closed"
            elif state == "quoted" or (state == "closed" and char == '"'):
                cells[-1], state = cells[-1] + char, "quoted"
            elif char == ",":
                cells, state = [*cells, ""], "start"
            elif char == '"' and state == "start":
                state = "quoted"
            elif char == '"' or state == "closed":
                return None
            else:
                cells[-1], state = cells[-1] + char, "bare"
        if state != "quoted":
            return cells, line_count
        cells[-1] += raw_line.removeprefix(line) + "\n"
    return None


def reference_salvaged_lines(text: str) -> list[tuple]:
    """Compute the expected `read_salvaged_lines` output for one file in a sequential pass."""
    lines, rows, index = text.split("\n")[:-1], [], 1
    header = parse_record_at(lines[:1], 0)
    while index < len(lines):
        record = parse_record_at(lines, index)
        if header and record and len(record[0]) == len(header[0]):
            rows.append((index + 1, record[1], True, record[0], None))
        else:
            rows.append((index + 1, 1, False, None, lines[index].removesuffix("\r")))
        index += rows[-1][1]
    return rows


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_salvage_across_blocks_matches_reference_parser(
    spark, inbox, warehouse_dir, broadcast_limit
):
    rng = random.Random(broadcast_limit)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        '","',
        "a",
        "ñ",
        "\r",
        "\n",
        "\n",
        "\n",
        "\r\n",
        '"\n',
    ]
    headers = ["A", "A,B", '"A","B,b",C\r', "", 'A,"B', '"A\nB",C']
    texts = [
        f"{header}\n{''.join(rng.choices(tokens, k=2500))}\n" for header in headers
    ]
    texts += [
        "A\n" + '"\n' * 1001,
        'A,B\n1,"' + "a long, valid cell\n" * 200 + '"\n',
        "A\n",
    ]
    for index, text in enumerate(texts):
        write_file(inbox / f"{index}.csv", text, age=index)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    warehouse = Warehouse(session, warehouse_dir)
    files_df = ingest_files(warehouse, str(inbox), "PLANTAS", framing=Framing.SALVAGE)

    expected = [row for text in texts for row in reference_salvaged_lines(text)]
    assert [
        row[2:] for row in collect_sorted_rows(read_salvaged_lines(warehouse))
    ] == expected
    assert sum(line_count > 1 for _, line_count, *_ in expected) > 600
    lines_per_file = [
        lines for _, lines in collect_sorted_rows(files_df, "file_name", "lines")
    ]
    assert lines_per_file == [text.count("\n") - 1 for text in texts]


def test_unclosed_quote_quarantines_one_line_despite_later_closing_quote(
    spark, inbox, warehouse_dir
):
    lines = [
        '0,"two\nlines",x',
        '1,"never closed,x',
        *(f"{n},fine,x" for n in range(20_000)),
    ]
    write_file(
        inbox / "sheet.csv", "\n".join(["N,TEXT,MORE", *lines, '2,pipe,5"', ""]), age=0
    )
    warehouse = Warehouse(spark, warehouse_dir)
    files_df = ingest_files(warehouse, str(inbox), "PLANTAS")
    assert collect_sorted_rows(files_df, "records", "malformed", "lines") == [
        (20_003, 2, 20_004)
    ]
    quarantined = collect_sorted_rows(
        warehouse.read("quarantine_files"), "first_line", "line"
    )
    assert quarantined == [(4, '1,"never closed,x'), (20_005, '2,pipe,5"')]
