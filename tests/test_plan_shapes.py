"""Tests for the query plan properties that let jobs scale to very large tables."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from fieldgrant.catalog import JOBS
from fieldgrant.plans import staging
from fieldgrant.programs import PROGRAMS
from fieldgrant.sources.feeds import SEED_SHEET, parse_feed
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import is_unique_key, linked, count_orphans
from tests.test_star import DIMENSION_KEYS

FORBIDDEN_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse_dir" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_read_only_jobs_avoid_cartesian_joins_and_python_execution(
    spark, sample_data, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample_data))
    assert not re.search(f"{FORBIDDEN_OPERATORS}|ExistingRDD", plan)


def test_reports_prune_columns_and_push_down_filters(spark, sample_data, plan_of):
    totals_plan = plan_of(JOBS["program_totals"](spark, sample_data))
    assert set(re.findall("ReadSchema: (.*)", totals_plan)) == {
        "struct<beneficiario_id:bigint,tipo_beneficio:string,monto:decimal(12,2)>"
    }
    indicator_plan = plan_of(JOBS["weighted_cost_reduction"](spark, sample_data))
    assert "In(tipo_cultivo, [ARROZ,MAIZ])" in indicator_plan
    assert "GreaterThan(hectareas_beneficiadas,0.00)" in indicator_plan


@pytest.mark.parametrize(
    "name", ["top_recipients", "top_savers", "staging_value_distribution"]
)
def test_rankings_apply_partial_limit_before_shuffle(spark, sample_data, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, sample_data))
    )


def test_duplicate_receipts_are_flagged_without_shuffling_rows(
    spark, sample_data, plan_of
):
    plan = plan_of(JOBS["seed_cleaning"](spark, sample_data))
    assert not re.search("Window|hashpartitioning", plan)


def test_parse_feed_shuffles_only_distinct_headers(spark, sample_data, plan_of):
    plan = plan_of(
        parse_feed(read_table(spark, sample_data, "feed_records"), SEED_SHEET)
    )
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["header"]
    assert "EqualTo(feed,SEMILLAS)" in plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


@pytest.mark.parametrize(
    ("name", "table", "passes"),
    [("load_all_staging", "feed_records", 1), ("seed_star_load", "beneficio", 2)],
)
def test_large_table_is_scanned_by_few_writes(
    spark, sample_data, monkeypatch, name, table, passes
):
    input_files = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        input_files.extend(writer._df.inputFiles())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    JOBS[name](spark, sample_data)
    assert sum(file.endswith(f"/{table}.parquet") for file in input_files) == passes


def test_write_jobs_run_sequentially_in_one_warehouse_without_cartesian_joins(
    spark, awkward_data, warehouse_dir, written_plans
):
    # These jobs load staging tables from raw records, which a warehouse with prebuilt ones rejects.
    ingest_jobs = {
        *staging.__all__,
        "full_etl_run",
        "seed_csv_to_star",
        "stream_staging_ingest",
    }
    data_dir = linked(spark, awkward_data, warehouse_dir)
    for name, job in JOBS.items():
        if name not in {*READ_ONLY_JOBS, *ingest_jobs}:
            job(spark, data_dir, warehouse_dir=warehouse_dir)
    assert not re.search(FORBIDDEN_OPERATORS, "".join(written_plans))

    read = Warehouse(spark, warehouse_dir).read
    grants = read("beneficio")
    ledger = read("load_ledger")
    facts = read("fact_beneficio")
    loaded_count = ledger.where("status = 'ok'").count()
    assert (
        grants.count()
        == read_table(spark, awkward_data, "beneficio").count() + loaded_count
    )
    assert ledger.count() == ledger.select("source", "id").distinct().count()
    for program in PROGRAMS:
        assert (
            read_table(spark, data_dir, program.staging_table)
            .where("NOT processed")
            .isEmpty()
        )
    assert is_unique_key(grants, "id") and is_unique_key(facts, "beneficio_id")
    assert all(
        count_orphans(facts, key, read(table), key) == 0
        for table, key in DIMENSION_KEYS.items()
    )
