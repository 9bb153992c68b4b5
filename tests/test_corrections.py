"""Propagation of updates and deletes to the summary and fact tables. All people are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from fieldgrant.operators.merge import MergePolicy
from fieldgrant.plans.star import facts, loader, star_restatement
from fieldgrant.plans.star.loader import ALL_PROGRAMS_ROUTE, load_star
from fieldgrant.plans.star.person_summary import update_person_summary
from fieldgrant.sources.changes import ChangeReader, Changes
from fieldgrant.sources.keyed import KeyedTable
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import (
    dump_tables,
    get_table_folders,
    linked,
    count_orphans,
    collect_sorted_rows,
)
from tests.test_incremental_star import RICE, denormalize_facts
from tests.test_star import DIMENSION_KEYS


@pytest.fixture
def store(spark, make_data, tmp_path) -> str:
    """Twelve beneficiaries at two addresses, each with one rice grant that shares their id."""
    data_dir = make_data(
        beneficio=[RICE | {"beneficiario_id": n} for n in range(1, 13)],
        beneficiario=[
            {"cedula": f"ID{n}", "direccion_id": 1 + n // 11} for n in range(1, 13)
        ],
        direccion=[{"canton": "DAULE"}, {"canton": "NOBOL"}],
        catalogo_cultivos=[{"codigo": "ARROZ"}, {"codigo": "MAIZ"}],
    )
    return linked(spark, data_dir, str(tmp_path / "store"))


def apply_corrections(
    spark, store: str, table: str, updates: dict[int, dict], gone: tuple = ()
) -> None:
    """Overwrite a table, applying `updates` by row id and deleting the ids in `gone`."""
    with Warehouse(spark, store).update() as txn:
        df = txn.read(table).filter(~col("id").isin(*gone))
        for row_id, values in updates.items():
            for column, value in values.items():
                typed_value = lit(value).cast(df.schema[column].dataType)
                updated_col = when(col("id") == row_id, typed_value).otherwise(
                    col(column)
                )
                df = df.withColumn(column, updated_col)
        txn.replace(table, df)


def grant_changes(
    spark, warehouse_dir: str, store: str, cutoff: date | None = None
) -> Changes:
    with Warehouse(spark, warehouse_dir).update() as txn:
        reader = ChangeReader(txn, "job", store)
        changes = reader.grant_changes(cutoff)
        reader.acknowledge(txn)
    return changes


def test_overwrite_diff_contains_only_updated_and_deleted_rows(
    spark, store, warehouse_dir
):
    cutoff = date(2025, 1, 1)
    assert not grant_changes(spark, warehouse_dir, store, cutoff).is_traced
    with Warehouse(spark, store).update() as txn:
        txn.compact("beneficio")
    assert grant_changes(spark, warehouse_dir, store, cutoff).differing("id").isEmpty()

    after_cutoff = {"created_at": datetime(2026, 1, 1)}
    apply_corrections(
        spark,
        store,
        "beneficio",
        {1: {"monto": None}, 2: {"acta": "X"}, 4: after_cutoff},
        (3,),
    )
    diff_df = grant_changes(spark, warehouse_dir, store, cutoff).differing(
        "id", "monto"
    )
    assert collect_sorted_rows(diff_df) == [(1, None), (1, 1), (3, 1), (4, 1)]
    apply_corrections(spark, store, "beneficio", {})
    assert collect_sorted_rows(
        grant_changes(spark, warehouse_dir, store).differing("id")
    ) == [(4,)]


def test_overwritten_external_files_are_not_used_as_previous_snapshot(
    spark, store, make_data, warehouse_dir
):
    grant_changes(spark, warehouse_dir, store)
    (external_uri,) = Warehouse(spark, store).folders("beneficio")
    replacement_path = Path(make_data(beneficio=[RICE]), "beneficio.parquet")
    Path(external_uri.removeprefix("file:")).write_bytes(replacement_path.read_bytes())
    apply_corrections(spark, store, "beneficio", {})
    changes = grant_changes(spark, warehouse_dir, store)
    assert (changes.is_traced, collect_sorted_rows(changes.differing("id"))) == (
        False,
        [(1,)],
    )


def test_summary_recomputes_only_corrected_persons_and_matches_full_rebuild(
    spark, store, tmp_path
):
    def refresh_summary(warehouse_name: str) -> tuple[int, dict]:
        with Warehouse(spark, str(tmp_path / warehouse_name)).step() as txn:
            recomputed_count = update_person_summary(txn, store)
        return recomputed_count, dump_tables(spark, txn.root)

    assert refresh_summary("kept")[0] == 12
    with Warehouse(spark, store).step() as txn:
        batch_df = spark.sql(
            "VALUES (1L, 'F', NULL), (2L, NULL, '099') AS t (id, genero, telefono)"
        )
        policies = dict.fromkeys(("genero", "telefono"), MergePolicy.UPDATE)
        KeyedTable("beneficiario", "id").merge(txn, batch_df, policies)
    assert refresh_summary("kept")[0] == 1

    grant_updates = {
        3: {"monto": 9},
        4: {"tipo_beneficio": "PLANTAS"},
        5: {"beneficiario_id": 6},
    }
    apply_corrections(
        spark, store, "beneficio", grant_updates | {1: {"acta": "X"}}, gone=(7,)
    )
    apply_corrections(spark, store, "beneficiario", {}, gone=(8,))
    apply_corrections(
        spark, store, "direccion", {1: {"parroquia": "X"}, 2: {"canton": "VINCES"}}
    )
    assert refresh_summary("kept") == (
        len({3, 4, 5, 6, 7, 8, 11, 12}),
        refresh_summary("rebuilt")[1],
    )


def test_rejects_are_retried_only_after_a_dimension_changes(
    spark, store, warehouse_dir, monkeypatch
):
    def append_row(table: str, select_list: str) -> None:
        with Warehouse(spark, store).update() as txn:
            txn.append(table, spark.sql(f"SELECT {select_list}"))

    apply_corrections(spark, store, "beneficio", {1: {"tipo_cultivo": "YUCA"}})
    warehouse = Warehouse(spark, warehouse_dir)
    load_star(warehouse, store, [ALL_PROGRAMS_ROUTE])
    append_row(
        "beneficio", "13 AS id, 2 AS beneficiario_id, 'SEMILLAS' AS tipo_beneficio"
    )
    with monkeypatch.context() as patch:
        patch.delattr(loader._LoadRun, "_hopeful_rejects")
        assert [
            load_star(warehouse, store, [ALL_PROGRAMS_ROUTE])[0].pending for _ in "12"
        ] == [2, 2]
    append_row("catalogo_cultivos", "'YUCA' AS codigo, '{}' AS atributos")
    assert (
        load_star(warehouse, store, [ALL_PROGRAMS_ROUTE])[0].written[facts.FACTS] == 1
    )


def test_restatement_matches_full_rebuild_and_preserves_unaffected_folders(
    spark, store, warehouse_dir, tmp_path, stopped_at
):
    def load(root: str, max_rows: int = 100) -> Warehouse:
        warehouse = Warehouse(spark, root)
        load_star(warehouse, store, [ALL_PROGRAMS_ROUTE], max_rows=max_rows)
        return warehouse

    affected, unaffected = load(warehouse_dir, max_rows=8).folders(facts.FACTS)
    corrections = {
        1: {"monto": 9, "tipo_cultivo": " maiz"},
        2: {"fecha_entrega": date(2026, 2, 1)},
        3: {"beneficiario_id": 12},
        4: {"tipo_beneficio": "PLANTAS"},
        5: {"tipo_cultivo": "YUCA"},
        7: {"acta": "X"},
    }
    apply_corrections(spark, store, "beneficio", corrections, gone=(6,))
    version = load(warehouse_dir).version
    with stopped_at(facts.FACTS):
        star_restatement(spark, store, warehouse_dir)
    assert Warehouse(spark, warehouse_dir).version == version

    audit_log = collect_sorted_rows(star_restatement(spark, store, warehouse_dir))
    assert audit_log == [
        (
            1,
            1,
            "restated",
            "codigo_cultivo, valor_monetario",
            "SEMILLAS",
            "SEMILLAS",
            1,
            9,
        ),
        (2, 1, "restated", "fecha_beneficio", "SEMILLAS", "SEMILLAS", 1, 1),
        (3, 1, "restated", "beneficiario_id", "SEMILLAS", "SEMILLAS", 1, 1),
        (4, 1, "restated", "tipo_beneficio", "SEMILLAS", "PLANTAS", 1, 1),
        (5, 1, "unknown_crop", "codigo_cultivo", "SEMILLAS", "SEMILLAS", 1, 1),
        (6, 1, "removed", None, "SEMILLAS", None, 1, None),
    ]
    incremental = load(warehouse_dir)
    rebuilt = load(str(tmp_path / "rebuilt"))
    assert {affected, unaffected}.intersection(incremental.folders(facts.FACTS)) == {
        unaffected
    }
    assert collect_sorted_rows(denormalize_facts(incremental)) == collect_sorted_rows(
        denormalize_facts(rebuilt)
    )
    assert collect_sorted_rows(
        incremental.read(ALL_PROGRAMS_ROUTE.rejects), "beneficio_id"
    ) == [(5,)]
    assert set(collect_sorted_rows(incremental.read(facts.FACTS), "load_run")) == {(1,)}
    for dimension, key in DIMENSION_KEYS.items():
        assert (
            count_orphans(
                incremental.read(facts.FACTS), key, incremental.read(dimension), key
            )
            == 0
        )
    assert (
        collect_sorted_rows(star_restatement(spark, store, warehouse_dir)) == audit_log
    )
    assert Warehouse(spark, warehouse_dir).version == incremental.version


def test_restatement_preserves_fact_location_and_updates_summary(
    shuffling_spark, store, warehouse_dir
):
    warehouse = Warehouse(shuffling_spark, warehouse_dir)
    load_star(warehouse, store, [ALL_PROGRAMS_ROUTE])
    with warehouse.step() as txn:
        update_person_summary(txn, store)
    apply_corrections(shuffling_spark, store, "beneficiario", {1: {"direccion_id": 2}})
    apply_corrections(shuffling_spark, store, "beneficio", {1: {"monto": 5}})
    star_restatement(shuffling_spark, store, warehouse_dir)
    read = Warehouse(shuffling_spark, warehouse_dir).read
    columns = ("beneficio_id", "ubicacion_key", "valor_monetario")
    assert collect_sorted_rows(read(facts.FACTS), *columns)[0] == (1, 1, 5)
    assert collect_sorted_rows(
        read("persona_resumen"), "persona_id", "canton", "amount"
    )[0] == (1, "NOBOL", 5)


def test_restatement_is_noop_without_star_schema(spark, empty_data, warehouse_dir):
    assert star_restatement(spark, empty_data, warehouse_dir).collect() == []
    assert get_table_folders(spark, warehouse_dir) == {}
