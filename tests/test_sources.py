"""Tests for CSV record parsing and atomic warehouse updates."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fieldgrant.sources import warehouse as warehouse_module
from fieldgrant.sources.records import split_record
from fieldgrant.sources.tables import available_tables, link_tables, read_table
from fieldgrant.sources.warehouse import Warehouse
from fieldgrant.workspace import (
    materialize,
    run_concurrently,
    shared_folder,
    temporary_steps,
)
from tests.tables import csv_record, collect_sorted_rows


def split_all(spark, records: list[str]) -> list:
    records_df = spark.createDataFrame(pa.table({"record": records}))
    return [
        fields for (fields,) in records_df.select(split_record(col("record"))).collect()
    ]


def test_split_record_round_trips_quoted_fields(spark):
    rng = random.Random(6)

    def random_field() -> str:
        return "".join(rng.choices('a ,"\n\r\\ñ🌾', k=rng.randrange(5)))

    rows = [[random_field() for _ in range(rng.randint(1, 6))] for _ in range(500)]
    rows += [['long, "quoted" text\n' * 20_000, "end"], ['"'] * 20_000]
    assert split_all(spark, list(map(csv_record, rows))) == rows


def test_split_record_returns_null_for_malformed_quoting(spark):
    malformed = ['a,"open', 'a,b"c', '"a"b', ' "a"', "a\nb", "a,b\r", '"a\\"b"']
    assert split_all(spark, malformed) == [None] * len(malformed)


def test_update_is_visible_only_after_commit(spark, warehouse_dir):
    with Warehouse(spark, warehouse_dir).update() as txn:
        txn.append("numbers", spark.range(2))
        txn.append(
            "numbers", spark.range(2, 3).select(col("id").cast("int"), lit("extra"))
        )
        assert txn.read("numbers").count() == 3
        assert Warehouse(spark, warehouse_dir).names() == []
    assert collect_sorted_rows(Warehouse(spark, warehouse_dir).read("numbers")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_update_rolls_back(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.update() as txn:
        txn.replace("numbers", spark.range(1))
    with pytest.raises(InterruptedError), warehouse.update() as txn:
        txn.replace("numbers", spark.range(5))
        txn.append("others", spark.range(5))
        raise InterruptedError
    for reader in (warehouse, Warehouse(spark, warehouse_dir)):
        assert reader.names() == ["numbers"] and reader.read("numbers").count() == 1


def test_readers_keep_their_snapshot_and_stale_writer_is_rejected(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    stale_writer = Warehouse(spark, warehouse_dir)
    with warehouse.update() as txn:
        txn.replace("numbers", spark.range(1))
    snapshot_df = warehouse.read("numbers")
    with warehouse.update() as txn:
        txn.replace("numbers", snapshot_df.union(snapshot_df))
    with pytest.raises(FileExistsError), stale_writer.update() as txn:
        txn.replace("numbers", spark.range(9))
    assert (
        snapshot_df.count(),
        Warehouse(spark, warehouse_dir).read("numbers").count(),
    ) == (1, 2)


def test_highest_id_tracks_appends_and_replacements(spark, warehouse_dir):
    with Warehouse(spark, warehouse_dir).update() as txn:
        assert txn.highest_id("numbers") == 0
        txn.append("numbers", spark.range(-9, -3))
        assert txn.highest_id("numbers") == 0
        for end in (8, 5, 0):
            txn.append("numbers", spark.range(end))
    with Warehouse(spark, warehouse_dir).update() as txn:
        assert txn.highest_id("numbers") == 7
        txn.replace("numbers", spark.range(20))
        assert txn.highest_id("numbers") == 19


def test_route_splits_and_counts_rows_in_one_write(spark, warehouse_dir):
    df = spark.range(6).withColumn("half", (col("id") / 3).cast("int"))
    destination = when(col("id") % 2 == 0, "even").when(col("id") < 5, "odd")
    schemas = {"even": df.schema, "odd": df.drop("half").schema, "none": df.schema}
    with Warehouse(spark, warehouse_dir).update() as txn:
        for _ in range(2):
            result = txn.route(
                df, destination, schemas, {"top": F.max("id")}, ["odd"], ["half"]
            )
    assert (result.count, result.metrics) == (
        6,
        {"even": 3, "odd": 2, "none": 0, "top": 5},
    )
    assert collect_sorted_rows(txn.read("even")) == [(0, 0), (2, 0), (4, 1)]
    assert collect_sorted_rows(txn.read("odd")) == [(1,), (1,), (3,), (3,)]
    assert txn.read("none").isEmpty()


@pytest.mark.parametrize("partition_by", [[], ["half"]])
def test_compaction_preserves_rows_and_layout(spark, warehouse_dir, partition_by):
    df = spark.range(4).withColumn("half", (col("id") / 2).cast("int"))
    for version in range(1, 7):
        warehouse = Warehouse(spark, warehouse_dir)
        with warehouse.update() as txn:
            if version == 5:
                txn.compact("log")
            else:
                txn.route(
                    df, lit("log"), {"log": df.schema}, None, ["log"], partition_by
                )
        assert warehouse.version == version
    assert len(warehouse.folders("log")) == 2
    assert collect_sorted_rows(warehouse.read("log")) == sorted(
        collect_sorted_rows(df) * 5
    )


@pytest.mark.parametrize("partition_by", [[], ["half"]])
def test_incremental_compaction_preserves_rows_and_reduces_folder_count(
    spark, warehouse_dir, monkeypatch, partition_by
):
    monkeypatch.setattr(warehouse_module, "SCATTERED_FOLDERS", 2)
    folder_counts = []
    with Warehouse(spark, warehouse_dir).update() as txn:
        for row_id in range(5):
            row_df = spark.range(row_id, row_id + 1).withColumn(
                "half", lit(row_id // 3)
            )
            txn.route(
                row_df, lit("log"), {"log": row_df.schema}, None, ["log"], partition_by
            )
            if txn.is_scattered("log"):
                txn.compact("log", recent_only=True)
            folder_counts.append(len(txn.folders("log")))
    assert folder_counts == [1, 1, 2, 2, 3]
    assert collect_sorted_rows(txn.read("log")) == [
        (row_id, row_id // 3) for row_id in range(5)
    ]


def test_rows_are_written_at_most_twice_over_sixty_steps(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    for row_id in range(60):
        with warehouse.step() as txn:
            txn.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
    files = Path(warehouse_dir).rglob("*.parquet")
    write_counts = Counter(
        key for file in files for key in pq.ParquetFile(file).read()["id"].to_pylist()
    )
    assert write_counts == {row_id: 2 if row_id < 48 else 1 for row_id in range(60)}
    assert (len(warehouse.sealed_folders("log")), len(warehouse.folders("log"))) == (
        3,
        15,
    )
    assert collect_sorted_rows(warehouse.read("log")) == [
        (row_id,) for row_id in range(60)
    ]


def test_highest_id_includes_dangling_foreign_keys(spark, make_data, warehouse_dir):
    data_dir = make_data(
        beneficiario=[{"direccion_id": 70}], beneficio=[{"beneficiario_id": 900}]
    )
    warehouse = Warehouse(spark, warehouse_dir)
    link_tables(warehouse, data_dir)
    with warehouse.update() as txn:
        assert (txn.highest_id("beneficiario"), txn.highest_id("direccion")) == (
            900,
            70,
        )


def test_updating_linked_tables_leaves_source_files_unchanged(
    spark, make_data, tmp_path
):
    data_dir = make_data(direccion=[{"canton": "DAULE"}])
    before = {file: file.read_bytes() for file in Path(data_dir).iterdir()}
    first, second = (Warehouse(spark, tmp_path / name) for name in ("first", "second"))
    link_tables(first, data_dir)
    with first.update() as txn:
        txn.append("direccion", spark.range(7, 8))
    link_tables(second, first.root)

    assert available_tables(spark, second.root) == available_tables(spark, data_dir)
    assert collect_sorted_rows(read_table(spark, second.root, "direccion"), "id") == [
        (1,),
        (7,),
    ]
    assert {file: file.read_bytes() for file in Path(data_dir).iterdir()} == before


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_temporary_steps_removes_only_files_written_in_its_scope(spark):
    def materialize_step() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = materialize_step()
    with temporary_steps(spark):
        temp_files = [
            materialize_step(),
            *run_concurrently(spark, materialize_step, materialize_step),
        ]
        assert all(file.exists() for file in temp_files)
    assert existing_file.exists() and materialize_step().exists()
    assert not any(file.parent.exists() for file in temp_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///shared"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
