"""Tests for the upsert load path. All personal data and IDs are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from fieldgrant.plans import operational, quality, upsert
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import (
    dump_tables,
    get_table_folders,
    is_unique_key,
    linked,
    count_orphans,
    make_feed_record,
    collect_sorted_rows,
)

DAY = date(2024, 3, 1)
IDS = {"A": "0900000001", "B": "0900000002", "C": "0900000003"}


def test_entity_upsert_load_matches_expected_output(spark, make_data, warehouse_dir):
    ana = {
        "cedula": IDS["A"],
        "nombres_apellidos": " ana ",
        "canton": "daule",
        "coordenada_x": "2",
    }
    eva = {
        "nombres_apellidos": "EVA",
        "organizacion": "coop sur",
        "fecha_entrega": DAY,
        "inversion": 30,
    }
    data_dir = make_data(
        beneficiario=[
            {"cedula": "OLD ID", "nombres_completos": "Ana", "telefono": "555"}
        ],
        beneficio=[{"beneficiario_id": 1, "fecha_entrega": DAY, "monto": 10}],
        direccion=[{"canton": "DAULE", "coordenada_x": "1", "coordenada_y": "1"}],
        stg_semilla=[ana | {"fecha_retiro": DAY}, ana, eva, eva, {"fecha_retiro": DAY}],
        stg_fertilizante=[
            {
                "nombres_apellidos": "eva",
                "canton": "DAULE",
                "coord_x": "3",
                "coord_y": "3",
                "precio_kit": 7,
            }
        ]
        * 2,
    )
    assert collect_sorted_rows(
        upsert.entity_upsert_load(spark, data_dir, warehouse_dir)
    ) == [
        ("FERTILIZANTES", "benefits", "inserted", 2),
        ("FERTILIZANTES", "organizations", "unchanged", 1),
        ("FERTILIZANTES", "persons", "unchanged", 1),
        ("FERTILIZANTES", "persons", "updated", 1),
        ("FERTILIZANTES", "places", "updated", 1),
        ("FERTILIZANTES", "recipients", "inserted", 1),
        *(
            ("SEMILLAS", "benefits", outcome, 1)
            for outcome in sorted(upsert.benefits.OUTCOMES)
        ),
        ("SEMILLAS", "memberships", "inserted", 1),
        ("SEMILLAS", "organizations", "inserted", 1),
        ("SEMILLAS", "persons", "inserted", 1),
        ("SEMILLAS", "persons", "updated", 1),
        ("SEMILLAS", "places", "updated", 1),
        ("SEMILLAS", "recipients", "inserted", 2),
    ]
    read = Warehouse(spark, warehouse_dir).read
    assert collect_sorted_rows(
        read("beneficiario"), "nombres_completos", "cedula", "telefono"
    ) == [
        ("ANA", IDS["A"], "555"),
        ("EVA", None, None),
    ]
    assert collect_sorted_rows(read("ubicacion")) == [
        ("DAULE||", 2.0, 3.0, "direccion")
    ]
    assert collect_sorted_rows(read("beneficio"), "monto") == [(7,), (7,), (10,), (30,)]


def test_missing_address_is_filled_from_delivery(spark, make_data, warehouse_dir):
    rows = [
        {"cedula": IDS[name], "nombres_apellidos": name, "canton": "nobol"}
        for name in IDS
    ]
    data_dir = make_data(
        direccion=[{"canton": "DAULE"}],
        beneficiario=[{"cedula": IDS["A"], "direccion_id": 1}, {"cedula": IDS["B"]}],
        stg_semilla=rows,
    )
    upsert.entity_upsert_load(spark, data_dir, warehouse_dir)
    read = Warehouse(spark, warehouse_dir).read
    addresses_df = read("direccion").withColumnRenamed("id", "direccion_id")
    person_addresses_df = read("beneficiario").join(addresses_df, "direccion_id")
    person_cantons = collect_sorted_rows(
        person_addresses_df, "nombres_completos", "canton"
    )
    assert person_cantons == [("A", "DAULE"), ("B", "NOBOL"), ("C", "NOBOL")]


def test_resumed_upsert_load_processes_each_row_exactly_once(
    shuffling_spark, awkward_data, warehouse_dir, stopped_at
):
    spark = shuffling_spark
    with stopped_at("beneficio", occurrence=2):
        upsert.entity_upsert_load(spark, awkward_data, warehouse_dir)
    upsert.entity_upsert_load(spark, awkward_data, warehouse_dir)

    read = Warehouse(spark, warehouse_dir).read
    ledger_df = read("delivery_links")
    grants_df = read("beneficio")
    for table in ("stg_semilla", "stg_fertilizante"):
        pending_df = read_table(spark, awkward_data, table).filter("NOT processed")
        assert collect_sorted_rows(
            ledger_df.filter(ledger_df.source == table), "id"
        ) == collect_sorted_rows(pending_df, "id")
    inserted_df = ledger_df.filter("outcome = 'inserted'")
    assert (
        grants_df.count()
        == read_table(spark, awkward_data, "beneficio").count() + inserted_df.count()
    )
    assert is_unique_key(grants_df, "id") and is_unique_key(read("beneficiario"), "id")
    assert count_orphans(inserted_df, "beneficio_id", grants_df) == 0
    assert count_orphans(inserted_df, "beneficiario_id", read("beneficiario")) == 0
    with_location_df = ledger_df.dropna(subset="place_key")
    with_organization_df = ledger_df.dropna(subset="asociacion")
    assert (
        count_orphans(with_location_df, "place_key", read("ubicacion"), "place_key")
        == 0
    )
    assert (
        count_orphans(
            with_organization_df, "asociacion", read("organizacion"), "nombre"
        )
        == 0
    )


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (upsert.place_upsert, "ubicacion", "place_key"),
        (upsert.organization_upsert, "organizacion", "id"),
        (upsert.benefit_insert_if_absent, "beneficio", "id"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, awkward_data, warehouse_dir, job, table, key
):
    job(spark, awkward_data, warehouse_dir)
    snapshot = dump_tables(spark, warehouse_dir, table)
    job(spark, awkward_data, warehouse_dir)
    assert dump_tables(spark, warehouse_dir, table) == snapshot
    assert is_unique_key(Warehouse(spark, warehouse_dir).read(table), key)


def test_person_upsert_preserves_schema_and_ids(spark, awkward_data, warehouse_dir):
    upsert.person_upsert(spark, awkward_data, warehouse_dir)
    before_df = read_table(spark, awkward_data, "beneficiario")
    after_df = Warehouse(spark, warehouse_dir).read("beneficiario")
    unchanged_columns = ("id", "fecha_nacimiento", "direccion_id", "hectarias_totales")
    assert after_df.dtypes == before_df.dtypes and is_unique_key(after_df, "id")
    assert set(collect_sorted_rows(before_df, *unchanged_columns)) <= set(
        collect_sorted_rows(after_df, *unchanged_columns)
    )


def test_only_valid_rows_are_loaded_without_duplicates_across_load_paths(
    spark, make_data, warehouse_dir
):
    seed_row = {
        "nombres_apellidos": "ana",
        "fecha_retiro": DAY,
        "cultivo": "maíz",
        "quintil": 2,
    }
    fertilizer_row = {"nombres_apellidos": "eva", "precio_kit": 7, "organico_foliar": 3}
    data_dir = make_data(
        stg_semilla=[
            seed_row | {"cedula": "9OO000001.0", "inversion": -5},
            seed_row | {"cedula": "123"},
        ],
        stg_fertilizante=[fertilizer_row, fertilizer_row | {"cedula": "5000000000"}],
    )
    upsert.entity_upsert_load(spark, data_dir, warehouse_dir)
    operational.fertilizer_staging_to_operational(spark, data_dir, warehouse_dir)
    upsert.benefit_insert_if_absent(spark, data_dir, warehouse_dir)

    read = Warehouse(spark, warehouse_dir).read
    grants_df = read("beneficio")
    assert collect_sorted_rows(grants_df, "tipo_cultivo", "monto") == [
        (None, 7),
        ("MAIZ", 0),
    ]
    assert collect_sorted_rows(read("beneficiario"), "cedula") == [(None,), (IDS["A"],)]
    assert collect_sorted_rows(
        read("beneficio_semillas").join(grants_df, "id"), "quintil"
    ) == [(2,)]
    assert collect_sorted_rows(
        read("beneficio_fertilizantes").join(grants_df, "id"), "total_units"
    ) == [(3,)]
    rejected_df = read("load_ledger").filter("status <> 'ok'")
    assert (
        collect_sorted_rows(rejected_df, "id", "error_message")
        == [(2, "broken rules: CEDULA")] * 2
    )
    status_df = quality.staging_status(spark, linked(spark, data_dir, warehouse_dir))
    assert tuple(status_df.groupBy().sum("pending", "errors").first()) == (0, 2)


def test_upserts_skip_grants_inserted_by_operational_load(
    spark, make_data, warehouse_dir
):
    row = {"cedula": IDS["A"], "nombres_apellidos": "ANA", "fecha_retiro": DAY}
    data_dir = make_data(stg_semilla=[row])
    operational.seed_staging_to_operational(spark, data_dir, warehouse_dir)
    upsert.entity_upsert_load(spark, data_dir, warehouse_dir)
    outcomes_df = upsert.benefit_insert_if_absent(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(outcomes_df, "outcome") == [("exists",)]
    assert Warehouse(spark, warehouse_dir).read("beneficio").count() == 1


def test_legacy_fertilizer_csv_load_matches_expected_output(
    spark, make_data, warehouse_dir
):
    ana = {
        "nombres_apellidos": " ana ",
        "canton": "daule",
        "precio_kit": "7.005",
        "acta": " a-1 ",
    }
    csv_rows = [
        ana
        | {
            "cedula": f"{IDS['A']}001",
            "tipo_cultivo": "cafe",
            "numero_kits_entregados": "2",
        },
        ana | {"cedula": IDS["A"], "tipo_cultivo": "yuca", "coordenada_x": "612345E"},
        ana | {"hactarias": "-1", "tipo_cultivo": "cacao"},
        {"cedula": IDS["B"], "acta": " None"},
        {"canton": "nobol"},
        ana | {"cedula": "12", "edad": "121"},
    ]
    data_dir = make_data(
        feed_records=[make_feed_record("FERTILIZANTES_CSV", row) for row in csv_rows],
        catalogo_cultivos=[
            {"codigo": "CACAO", "atributos": '{"clasificacion_economica": "X"}'}
        ],
    )
    result_df = upsert.fertilizer_csv_to_operational(spark, data_dir, warehouse_dir)
    columns = "id numero_acta cedula_corregida errors loaded person_first_id clasificacion_economica"
    assert collect_sorted_rows(result_df, *columns.split()) == [
        (1, "a-1", IDS["A"], [], True, 1, "X"),
        (2, "a-1", IDS["A"], [], True, 1, "NO_CLASIFICADO"),
        (3, "a-1", None, ["HECTAREAS"], False, None, None),
        (4, None, IDS["B"], ["SIN_NOMBRE"], False, None, None),
        (5, None, None, [], False, None, None),
        (6, "a-1", None, [], True, 6, None),
    ]
    output_tables = (
        "beneficio",
        "beneficio_fertilizantes_csv",
        "beneficiario",
        "load_ledger",
    )
    snapshot = dump_tables(spark, warehouse_dir, *output_tables)
    upsert.fertilizer_csv_to_operational(spark, data_dir, warehouse_dir)
    assert dump_tables(spark, warehouse_dir, *output_tables) == snapshot
    assert [len(snapshot[table]) for table in output_tables] == [3, 3, 2, 6]
    read = Warehouse(spark, warehouse_dir).read
    assert set(collect_sorted_rows(read("beneficio"), "tipo_beneficio", "monto")) == {
        ("FERTILIZANTES", Decimal("7.01"))
    }
    assert collect_sorted_rows(read("fertilizer_csv_places"), "canton", "x") == [
        ("DAULE", 612345)
    ]
    assert collect_sorted_rows(read("fertilizer_csv_invalid"), "id") == [(3,), (4,)]


def test_quarantined_rows_accumulate_and_noop_run_writes_no_files(
    spark, make_data, warehouse_dir
):
    rows = [{"cedula": "123", "nombres_apellidos": name} for name in ("ANA", "EVA")]
    for row_count in (1, 2):
        data_dir = make_data(stg_semilla=rows[:row_count])
        upsert.entity_upsert_load(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(
        Warehouse(spark, warehouse_dir).read("seed_invalid"), "id"
    ) == [(1,), (2,)]
    files_before = set(Path(warehouse_dir).rglob("*"))
    assert upsert.entity_upsert_load(spark, data_dir, warehouse_dir).isEmpty()
    assert set(Path(warehouse_dir).rglob("*")) == files_before


def test_person_upsert_rewrites_only_affected_partitions(
    spark, make_data, warehouse_dir
):
    existing_persons = [
        {"cedula": f"ID{n}", "nombres_completos": f"NAME {n}"} for n in range(500)
    ]
    for phone in ("111", "222"):
        partitions_before = get_table_folders(spark, warehouse_dir).get("beneficiario")
        batch = [
            {"cedula": f"ID{n}", "nombres_apellidos": f"NAME {n}", "telefono": phone}
            for n in range(10)
        ]
        data_dir = make_data(beneficiario=existing_persons, stg_semilla=batch)
        upsert.person_upsert(spark, data_dir, warehouse_dir)
    assert len(partitions_before) == 16 and 6 <= len(
        partitions_before & get_table_folders(spark, warehouse_dir)["beneficiario"]
    )
    phone_counts_df = (
        Warehouse(spark, warehouse_dir).read("beneficiario").groupBy("telefono").count()
    )
    assert collect_sorted_rows(phone_counts_df) == [(None, 490), ("222", 10)]
