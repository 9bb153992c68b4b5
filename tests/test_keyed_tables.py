"""Tests for merges that rewrite only affected partitions and lookups that skip row groups."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5

from fieldgrant.operators.joins import prefilter_by_keys
from fieldgrant.operators.merge import MergePolicy
from fieldgrant.plans.operational import registers
from fieldgrant.sources import keyed
from fieldgrant.sources import warehouse as warehouse_module
from fieldgrant.sources.keyed import KeyedTable
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import collect_sorted_rows

THINGS = KeyedTable("things", "id")
OVERWRITE = {"value": MergePolicy.OVERWRITE}


@pytest.fixture
def warehouse(spark, warehouse_dir) -> Warehouse:
    """A warehouse whose `things` table holds ids 0 to 299, each with value 0."""
    seeded_warehouse = Warehouse(spark, warehouse_dir)
    with seeded_warehouse.update() as txn:
        txn.replace("things", spark.range(300).withColumn("value", lit(0)))
    return seeded_warehouse


def merge(warehouse: Warehouse, values_by_id: dict) -> dict[str, int]:
    batch_df = warehouse.spark.createDataFrame(
        list(values_by_id.items()), "id long, value int"
    )
    with warehouse.step() as txn:
        return THINGS.merge(txn, batch_df.coalesce(1), OVERWRITE).tally()


def test_merges_appends_and_deletes_match_reference_dict(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "MIN_BUCKETS", 4)
    monkeypatch.setattr(keyed, "SCATTERED_FOLDERS", 2)
    rng = random.Random(0)
    expected = dict.fromkeys(range(300), 0)
    for iteration in range(1, 5):
        if iteration == 4:
            monkeypatch.setattr(keyed, "MIN_BUCKETS", 17)
        upserts = {
            rng.choice(list(expected)): iteration,
            -iteration: None,
            -10 * iteration: iteration,
        }
        merge(warehouse, upserts)
        expected |= upserts | {1000 + iteration: None}
        deleted_id = rng.choice(list(expected))
        del expected[deleted_id]
        with warehouse.step() as txn:
            txn.append("things", spark.range(1000 + iteration, 1001 + iteration))
            THINGS.delete(txn, spark.range(deleted_id, deleted_id + 1))
        assert collect_sorted_rows(warehouse.read("things")) == sorted(expected.items())
    assert len(warehouse.folders("things")) == 17


def test_only_partitions_with_a_changed_row_are_rewritten(warehouse):
    merge(warehouse, {1: 1})
    initial_folders = set(warehouse.folders("things"))
    version = warehouse.version

    assert merge(warehouse, {}) == {"inserted": 0, "updated": 0, "unchanged": 300}
    assert merge(warehouse, {1: 1, 2: 0}) == {
        "inserted": 0,
        "updated": 2,
        "unchanged": 298,
    }
    assert warehouse.version == version
    merge(warehouse, {500: 5, 3: 0})
    assert initial_folders < set(warehouse.folders("things"))
    merge(warehouse, dict.fromkeys(range(100, 200), 0) | {7: None})
    assert len(initial_folders - set(warehouse.folders("things"))) == 1


def count_scanned_rows(df: DataFrame, table: str) -> int:
    """Execute `df` and return the number of rows output by its Parquet scans of `table`."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    table_scans = (
        s
        for s in scans
        if f"write={table}-" in s.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)


@pytest.mark.parametrize("layout", ["appended", "adopted"])
def test_key_lookup_scans_small_fraction_of_large_registry(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(warehouse_module, "LOOKUP_GROUP_ROWS", 1000)
    session, row_count = spark.newSession(), 200_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    # These synthetic ids are unsorted, so min/max statistics cannot prune any row groups.
    people_df = session.range(row_count).withColumn(
        "cedula", md5(col("id").cast("string"))
    )
    with Warehouse(session, str(tmp_path / "store")).update() as txn:
        if layout == "appended":
            txn.append("beneficiario", people_df)
        else:
            people_df.write.parquet(f"{tmp_path}/beneficiario.parquet")
            txn.adopt(str(tmp_path), "beneficiario")
            registers.index_registries(txn)
        batch_df = txn.append(
            "batch", people_df.filter(col("id") % (row_count // 10) == 7)
        ).rows
    matched_df = prefilter_by_keys(txn.read("beneficiario"), batch_df, "cedula").select(
        "id"
    )
    assert 10 <= count_scanned_rows(matched_df, "beneficiario") <= 0.06 * row_count
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(batch_df, "id")
