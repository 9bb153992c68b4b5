"""Tests for change tracking and incremental star schema and summary loads, on synthetic data."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from fieldgrant.plans import star
from fieldgrant.plans.star import facts
from fieldgrant.plans.star.loader import ALL_PROGRAMS_ROUTE, load_star
from fieldgrant.plans.star.person_summary import update_person_summary
from fieldgrant.sources.changes import ChangeReader
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import (
    dump_tables,
    get_table_folders,
    linked,
    count_orphans,
    make_feed_record,
    collect_sorted_rows,
)
from tests.test_star import DIMENSION_KEYS

RICE = {"tipo_cultivo": "ARROZ", "fecha_entrega": date(2024, 5, 1), "monto": 1}
EARLY = {"created_at": datetime(2020, 1, 1)}


@pytest.fixture
def seen(spark, warehouse_dir):
    """Return a helper that consumes grant changes as a job would, giving (ids, is append-only)."""

    def consume_changes(
        data_dir: str, created_before: date | None = None
    ) -> tuple[list[int], bool] | None:
        with Warehouse(spark, warehouse_dir).update() as txn:
            reader = ChangeReader(txn, "job", data_dir)
            changes = reader.grant_changes(created_before)
            reader.acknowledge(txn)
        ids = [key for (key,) in collect_sorted_rows(changes.rows, "id")]
        return (ids, changes.only_added) if changes or ids else None

    return consume_changes


def test_new_source_files_are_read_once(make_data, tmp_path, seen):
    table_dir = tmp_path / "growing" / "beneficio.parquet"
    table_dir.mkdir(parents=True)

    def write_part_file(name: str, mtime: int, *rows: dict) -> str:
        (table_dir / name).write_bytes(
            Path(make_data(beneficio=rows), table_dir.name).read_bytes()
        )
        os.utime(table_dir / name, (mtime, mtime))
        return str(table_dir.parent)

    data_dir = write_part_file("a.parquet", 100, EARLY, {})
    assert seen(data_dir, date(2021, 1, 1)) == ([1], False)
    assert seen(data_dir, date(2021, 1, 1)) is None
    assert seen(write_part_file("b.parquet", 200, {"id": 3} | EARLY, {"id": 4})) == (
        [2, 3, 4],
        True,
    )
    assert seen(data_dir, date(2021, 1, 1)) is None
    assert seen(write_part_file("late.parquet", 150, {"id": 5})) == (
        [1, 2, 3, 4, 5],
        False,
    )
    assert seen(write_part_file("a.parquet", 300, {})) == ([1, 3, 4, 5], False)


def test_change_tracking_ignores_compaction_but_detects_overwrite(
    spark, make_data, tmp_path, seen
):
    data_dir = linked(spark, make_data(beneficio=[{}]), str(tmp_path / "store"))
    assert seen(data_dir) == ([1], False)
    with Warehouse(spark, data_dir).update() as txn:
        txn.append("beneficio", spark.range(2, 3))
    assert seen(data_dir) == ([2], True)
    with Warehouse(spark, data_dir).update() as txn:
        txn.append("beneficio", spark.range(3, 4))
        txn.compact("beneficio", recent_only=True)
    assert seen(data_dir) == ([3], True)
    assert seen(data_dir) is None
    with Warehouse(spark, data_dir).update() as txn:
        txn.replace("beneficio", txn.read("beneficio").filter("id <> 2"))
    assert seen(data_dir) == ([1, 3], False)


def corrupt_file(path: Path) -> None:
    """Make a file unreadable for the test, in a way that its listing does not show."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Return all facts with dimension attributes in place of generated surrogate keys."""
    attributes = ("dim_persona.es_beneficiario_semillas", "dim_cultivo.codigo_cultivo")
    facts_df = facts.read_facts_with_attributes(
        warehouse, None, *attributes, "dim_organizacion.nombre"
    )
    return facts_df.drop("cultivo_key", "organizacion_key", "load_run")


def test_incremental_load_reads_only_new_grants_and_rejects_and_matches_full_rebuild(
    spark, make_data, tmp_path
):
    fertilizer_grant = RICE | {"tipo_beneficio": "FERTILIZANTES"}
    initial_dir = make_data(
        beneficio=[RICE | {"beneficiario_id": n % 20 + 1} for n in range(40)]
        + [fertilizer_grant | {"beneficiario_id": 21}, RICE | {"tipo_cultivo": "YUCA"}]
        + [RICE | {"beneficiario_id": 50}, RICE | {"beneficiario_id": 22}]
        + [{"tipo_cultivo": "YUCA"}],
        beneficiario=[
            {"cedula": f"ID{n}", "direccion_id": 1 + n // 21} for n in range(22)
        ],
        direccion=[{"canton": "DAULE"}],
        canton_provincia=[{"canton": "NOBOL", "provincia": "GUAYAS"}],
        catalogo_cultivos=[{"codigo": "ARROZ"}],
    )
    new_grant = {"tipo_cultivo": "yuca", "fecha_entrega": date(2027, 1, 1)}
    increment_dir = make_data(
        beneficio=[
            new_grant | {"id": 100 + n, "beneficiario_id": (1, 21)[n % 2]}
            for n in range(10)
        ],
        beneficiario=[{"id": 50, "cedula": "LATE", "direccion_id": 1}],
        beneficiario_asociacion=[{"beneficiario_id": 50, "asociacion": "COOP"}],
        direccion=[{"id": 2, "canton": "NOBOL"}],
        catalogo_cultivos=[{"codigo": "YUCA"}],
    )
    store = linked(spark, initial_dir, str(tmp_path / "store"))
    incremental, rebuilt = (
        Warehouse(spark, str(tmp_path / name)) for name in ("kept", "rebuilt")
    )

    def refresh(warehouse: Warehouse) -> tuple[int, int, int]:
        (report,) = load_star(warehouse, store, [ALL_PROGRAMS_ROUTE])
        with warehouse.step() as txn:
            return (
                report.pending,
                report.written[facts.FACTS],
                update_person_summary(txn, store),
            )

    assert refresh(incremental) == (45, 41, 21)
    with Warehouse(spark, store).update() as txn:
        for table in txn.names():
            if not (new_df := read_table(spark, increment_dir, table)).isEmpty():
                txn.append(table, new_df)
    refresh(rebuilt)
    corrupt_file(Path(initial_dir, "beneficio.parquet"))

    assert refresh(incremental) == (14, 13, 4)
    assert collect_sorted_rows(denormalize_facts(incremental)) == collect_sorted_rows(
        denormalize_facts(rebuilt)
    )
    tables = (
        "dim_persona",
        "dim_ubicacion",
        "dim_tiempo",
        "persona_resumen",
        "persona_estado",
    )
    assert dump_tables(spark, incremental.root, *tables) == dump_tables(
        spark, rebuilt.root, *tables
    )
    assert collect_sorted_rows(
        incremental.read("fact_rejects_all"), "beneficio_id", "outcome"
    ) == [(45, "no_date")]
    version = incremental.version
    assert (refresh(incremental), incremental.version) == ((1, 0, 0), version)


def test_stale_rejects_are_not_retried_after_source_update_or_delete(
    spark, make_data, warehouse_dir
):
    tables = {
        "beneficiario": [{"cedula": "A", "direccion_id": 1}],
        "direccion": [{}],
        "catalogo_cultivos": [{"codigo": "ARROZ"}],
    }
    warehouse = Warehouse(spark, warehouse_dir)
    for grants in ([RICE | {"fecha_entrega": None}, {}], [RICE]):
        load_star(
            warehouse, make_data(beneficio=grants, **tables), [ALL_PROGRAMS_ROUTE]
        )
    assert collect_sorted_rows(
        warehouse.read(facts.FACTS), "beneficio_id", "load_run"
    ) == [(1, 2)]
    assert warehouse.read("fact_rejects_all").isEmpty()


def test_batched_reject_retry_resumes_after_interruption(
    spark, make_data, warehouse_dir, stopped_at
):
    cassava_grant = RICE | {"tipo_cultivo": " yuca"}
    late_arrival = {"created_at": datetime(2025, 1, 1)}
    initial_grants = [{}, cassava_grant | {"beneficiario_id": 9}, cassava_grant, RICE]
    data_dir = make_data(
        beneficio=[cassava_grant | late_arrival, *initial_grants],
        beneficiario=[{"cedula": "A", "direccion_id": 1}],
        direccion=[{}],
        catalogo_cultivos=[{"codigo": "ARROZ"}],
        stg_fertilizante=[{"cultivo": "Yuca"}],
    )
    with stopped_at(facts.FACTS, occurrence=4):
        star.star_reject_retry(spark, data_dir, warehouse_dir, max_rows=2)
    committed_df = Warehouse(spark, warehouse_dir).read(facts.FACTS)
    assert collect_sorted_rows(committed_df, "beneficio_id") == [(1,), (5,)]
    result_df = star.star_reject_retry(spark, data_dir, warehouse_dir, max_rows=2)
    assert collect_sorted_rows(
        result_df, "beneficio_id", "first_outcome", "outcome", "load_run", "cedula"
    ) == [
        (1, None, "loaded", 2, "A"),
        (2, "unknown_crop", "unknown_crop", None, None),
        (3, "unknown_crop", "no_person", None, None),
        (4, "unknown_crop", "loaded", 2, "A"),
        (5, "loaded", "loaded", 1, "A"),
    ]
    summary_df = Warehouse(spark, warehouse_dir).read("persona_resumen")
    assert collect_sorted_rows(summary_df, "grants", "amount", "crops") == [
        (3, 3, " YUCA, ARROZ")
    ]


def test_refresh_appends_new_rows_and_is_noop_without_changes(
    spark, make_data, warehouse_dir
):
    rows = [
        {"cedula": cedula, "cultivo": "ARROZ", "fecha_entrega": date(2024, 5, 1)}
        for cedula in "AB"
    ]
    for row_count in (1, 2):
        folders_before = get_table_folders(spark, warehouse_dir)
        data_dir = make_data(
            stg_semilla=rows[:row_count], catalogo_cultivos=[{"codigo": "ARROZ"}]
        )
        result_df = star.staging_to_star_refresh(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(result_df, "cedula", "es_beneficiario_semillas") == [
        ("A", True),
        ("B", True),
    ]
    folders_after = get_table_folders(spark, warehouse_dir)
    assert all(
        folders <= folders_after[table] for table, folders in folders_before.items()
    )

    corrupt_file(Path(data_dir, "stg_semilla.parquet"))
    files = set(Path(warehouse_dir).rglob("*"))
    star.staging_to_star_refresh(spark, data_dir, warehouse_dir)
    assert set(Path(warehouse_dir).rglob("*")) == files


def test_seed_csv_to_star_resumes_after_interruption(
    spark, make_data, warehouse_dir, stopped_at
):
    base_row = {
        "canton": "daule",
        "cultivo": "arroz",
        "fecha_retiro": "2024-03-01",
        "inversion": "7",
    }
    ana_row = base_row | {
        "nombres_apellidos": "ana",
        "organizacion": "coop",
        "hectarias_totales": "2",
    }
    rows = [
        ana_row,
        ana_row | {"inversion": "9"},
        ana_row | {"fecha_retiro": "2024-03-02", "canton": "nóbol", "cultivo": "yuca"},
        ana_row | {"fecha_retiro": "2024-03-03", "canton": ""},
        base_row
        | {"nombres_apellidos": "eva", "cedula": "900000001", "organizacion": "coop"},
        ana_row | {"cedula": "12"},
        ana_row | {"edad": "old"},
    ]
    data_dir = make_data(
        feed_records=[make_feed_record("SEMILLAS_CSV", row) for row in rows],
        canton_provincia=[{"canton": "NOBOL", "provincia": "GUAYAS"}],
    )
    with stopped_at(facts.FACTS):
        star.seed_csv_to_star(spark, data_dir, warehouse_dir)
    result_df = star.seed_csv_to_star(spark, data_dir, warehouse_dir)
    columns = "id person_key es_beneficiario_semillas organizacion place_key provincia codigo_cultivo"
    assert collect_sorted_rows(result_df, *columns.split()) == [
        (1, "ANA", True, "COOP", "DAULE||", "NO ESPECIFICADO", "ARROZ"),
        (3, "ANA", True, "COOP", "NOBOL||", "GUAYAS", "OTRO"),
        (
            5,
            "0900000001",
            False,
            "SIN ORGANIZACIÓN",
            "DAULE||",
            "NO ESPECIFICADO",
            "ARROZ",
        ),
    ]
    read = Warehouse(spark, warehouse_dir).read
    assert [
        status for _, status in collect_sorted_rows(read("load_ledger"), "id", "status")
    ] == [
        "ok",
        "repeat",
        "ok",
        "ok",
        "ok",
        "invalid",
    ]
    assert collect_sorted_rows(read("fact_rejects_seed_export"), "outcome") == [
        ("no_place",)
    ]
    for dimension, key in DIMENSION_KEYS.items():
        assert count_orphans(read(facts.FACTS), key, read(dimension), key) == 0
