"""Shuffle behavior of loads whose tables are too large to broadcast. All data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from fieldgrant.catalog import JOBS
from fieldgrant.operators import joins
from fieldgrant.plans.star import facts
from fieldgrant.plans.star.loader import ALL_PROGRAMS_ROUTE, load_star
from fieldgrant.programs import FERTILIZER, SEEDS
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import linked, collect_sorted_rows
from tests.test_corrections import apply_corrections
from tests.test_incremental_star import EARLY, RICE

PEOPLE = range(1, 20_001)


@pytest.fixture(scope="module")
def tight_spark(spark) -> SparkSession:
    """A session in which only reference tables and Bloom filters are small enough to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "6k")
    return session


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the DataFrame's physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_shuffles_with(shuffles: list[set[str]], *columns: str) -> int:
    return sum(not shuffle.isdisjoint(columns) for shuffle in shuffles)


@pytest.fixture
def shuffled(monkeypatch) -> list[set[str]]:
    """Capture `get_shuffle_columns` for every DataFrame written during the test."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return shuffles


@pytest.fixture
def crowd(make_data) -> str:
    """Recipients who each share an id with their address and grant. Even ids have early grants."""
    return make_data(
        beneficio=[
            RICE | {"beneficiario_id": n} | ({} if n % 2 else EARLY) for n in PEOPLE
        ],
        beneficiario=[{"cedula": f"ID{n}", "direccion_id": n} for n in PEOPLE],
        direccion=[{"canton": "DAULE"} for _ in PEOPLE],
        beneficiario_asociacion=[{"asociacion": f"CLUB {n}"} for n in PEOPLE],
        catalogo_cultivos=[{"codigo": "ARROZ"}],
    )


def test_semi_and_anti_joins_on_many_ids_are_exact_without_shuffling_rows(tight_spark):
    edge_cases = tight_spark.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,), (3,)], "id long"
    )
    df = (
        tight_spark.range(-9000, 9000)
        .union(edge_cases)
        .withColumn("load", F.hash("id"))
    )
    ids = tight_spark.range(-6000, 6000, 3).union(
        edge_cases.filter("id IS NULL OR id > 0")
    )
    for operator, how in (
        (joins.matching, "left_semi"),
        (joins.absent_from, "left_anti"),
    ):
        result = operator(df, ids, "id")
        assert count_shuffles_with(get_shuffle_columns(result), "id", "load") == 0
        assert collect_sorted_rows(result) == collect_sorted_rows(
            df.join(ids, "id", how)
        )


def test_stream_avoids_shuffling_existing_persons_and_enriches_facts_in_one_join(
    tight_spark, crowd, warehouse_dir, shuffled
):
    result = JOBS["stream_star_refresh"](tight_spark, crowd, warehouse_dir)
    # One shuffle to build the dimension and two to update its flags; none per micro-batch.
    assert count_shuffles_with(shuffled, "telefono") == 3
    assert count_shuffles_with(get_shuffle_columns(result), "valor_monetario") == 1
    assert collect_sorted_rows(
        result, "beneficio_id", "origin", "cedula", "direccion_id", "organizacion"
    ) == [(n, "stream" if n % 2 else "batch", f"ID{n}", n, f"CLUB {n}") for n in PEOPLE]


def test_grants_are_shuffled_once_and_stored_keys_reflect_address_change(
    tight_spark, crowd, warehouse_dir, shuffled
):
    store_dir = linked(tight_spark, crowd, warehouse_dir)
    load_star(Warehouse(tight_spark, store_dir), store_dir, [ALL_PROGRAMS_ROUTE])
    assert count_shuffles_with(shuffled, "monto", "valor_monetario") == 1
    apply_corrections(tight_spark, store_dir, "beneficiario", {1: {"direccion_id": 2}})
    JOBS["person_dimension"](tight_spark, store_dir, store_dir)
    warehouse = Warehouse(tight_spark, store_dir)
    keys = facts.person_keys(warehouse, warehouse.read(facts.FACTS))
    assert collect_sorted_rows(keys.filter("persona_key = 1"), "ubicacion_key") == [
        (2,)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(tight_spark):
    names = tight_spark.range(40_000).select(
        "id", col("id").cast("string").alias("name")
    )
    candidate_ids = {
        key
        for key, _ in collect_sorted_rows(
            joins.prefilter_with_bloom(names, names.filter("id < 2000"), "name")
        )
    }
    assert candidate_ids >= set(range(2000)) and len(candidate_ids) < 4000


def test_daily_refresh_resolves_all_person_keys_once(tight_spark, crowd, shuffled):
    result = JOBS["staging_to_star_refresh"](tight_spark, crowd)
    assert sum({"ubicacion_id", "persona_key"} <= columns for columns in shuffled) in (
        1,
        2,
    )
    assert collect_sorted_rows(result, "source", "source_id", "cedula") == [
        ("beneficio", n, f"ID{n}") for n in PEOPLE
    ]


def test_large_batch_updates_summary_without_joining_existing_rows(
    tight_spark, crowd, warehouse_dir, shuffled
):
    store_dir = linked(tight_spark, crowd, warehouse_dir)
    JOBS["person_summary_table"](tight_spark, store_dir, store_dir)
    with Warehouse(tight_spark, store_dir).update() as txn:
        new_grants = (
            txn.read("beneficio").filter("id > 100").withColumn("id", -col("id"))
        )
        txn.append("beneficio", new_grants)
    summary = JOBS["person_summary_table"](tight_spark, store_dir, store_dir)
    assert count_shuffles_with(shuffled, "old", "new") == 0
    assert collect_sorted_rows(summary, "persona_id", "grants") == [
        (n, 1 + (n > 100)) for n in PEOPLE
    ]


def test_upsert_load_shuffles_full_delivery_rows_once(
    shuffling_spark, awkward_data, shuffled
):
    JOBS["entity_upsert_load"](shuffling_spark, awkward_data)
    assert [
        count_shuffles_with(shuffled, program.detail_table)
        for program in (SEEDS, FERTILIZER)
    ] == [1, 1]


def test_restatement_copies_unchanged_facts_without_shuffle(
    spark, crowd, warehouse_dir
):
    store_dir = linked(spark, crowd, warehouse_dir)
    for created_before in (RICE["fecha_entrega"], None):
        load_star(
            Warehouse(spark, store_dir),
            store_dir,
            [ALL_PROGRAMS_ROUTE],
            created_before=created_before,
        )
    apply_corrections(spark, store_dir, "beneficio", {1: {"monto": 5}, 2: {"monto": 5}})
    JOBS["star_restatement"](spark, store_dir, store_dir)
    stored_facts = Warehouse(spark, store_dir).read(facts.FACTS)
    expected = [(n, 5 if n < 3 else 1) for n in PEOPLE]
    assert (
        collect_sorted_rows(stored_facts, "beneficio_id", "valor_monetario") == expected
    )
    # A shuffle by year would put restated and unchanged facts in the same file.
    files = stored_facts.select(
        input_file_name().alias("file"), "valor_monetario"
    ).distinct()
    assert files.count() == files.select("file").distinct().count()
