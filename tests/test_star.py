"""Tests for star schema keys, refreshes and incremental loads. All data is synthetic."""

from datetime import date, datetime

import pytest

from fieldgrant.plans import star
from fieldgrant.plans.star import facts
from fieldgrant.plans.star.loader import load_fertilizer_facts
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import dump_tables, is_unique_key, count_orphans, collect_sorted_rows

DIMENSION_KEYS = {
    "dim_tiempo": "tiempo_key",
    "dim_ubicacion": "ubicacion_key",
    "dim_organizacion": "organizacion_key",
    "dim_persona": "persona_key",
    "dim_cultivo": "cultivo_key",
}


def test_star_load_is_atomic_and_idempotent_with_valid_foreign_keys(
    spark, awkward_data, warehouse_dir, stopped_at
):
    with stopped_at(facts.FACTS):
        star.seed_star_load(spark, awkward_data, warehouse_dir)
    assert Warehouse(spark, warehouse_dir).names() == []

    loaded_df = star.seed_star_load(spark, awkward_data, warehouse_dir)
    read = Warehouse(spark, warehouse_dir).read
    for dimension, key in DIMENSION_KEYS.items():
        assert is_unique_key(read(dimension), key)
        assert count_orphans(read(facts.FACTS), key, read(dimension), key) == 0
    assert loaded_df.filter(
        "(organizacion = 'SIN ORGANIZACIÓN') <> (organizacion_key = -1)"
    ).isEmpty()
    assert all("/anio=" in file for file in read(facts.FACTS).inputFiles())

    snapshot = dump_tables(spark, warehouse_dir)
    star.seed_star_load(spark, awkward_data, warehouse_dir)
    assert dump_tables(spark, warehouse_dir) == snapshot


def test_rejected_grants_are_recorded_with_reason_and_retried(
    spark, make_data, warehouse_dir
):
    valid_grant = {
        "tipo_beneficio": "fertilizantes",
        "tipo_cultivo": " arroz",
        "fecha_entrega": date(2024, 5, 1),
    }
    overrides = [{}, {"tipo_cultivo": "YUCA"}, {"fecha_entrega": None}]
    overrides += [{"beneficiario_id": 3}, {"beneficiario_id": 2}]
    tables = {
        "beneficio": [valid_grant | override for override in overrides],
        "beneficiario": [
            {"cedula": "A", "direccion_id": 1},
            {"cedula": "B", "direccion_id": 2},
        ],
        "direccion": [{}],
    }
    warehouse = Warehouse(spark, warehouse_dir)

    first_load = load_fertilizer_facts(
        warehouse, make_data(**tables, catalogo_cultivos=[{"codigo": "ARROZ"}])
    )
    assert (first_load.run, first_load.pending, first_load.written[facts.FACTS]) == (
        1,
        5,
        1,
    )
    reasons = collect_sorted_rows(
        warehouse.read("fact_rejects_fertilizantes"), "beneficio_id", "outcome"
    )
    assert reasons == [
        (2, "unknown_crop"),
        (3, "no_date"),
        (4, "no_person"),
        (5, "no_place"),
    ]

    updated_dir = make_data(
        **tables, catalogo_cultivos=[{"codigo": "ARROZ"}, {"codigo": "YUCA"}]
    )
    assert load_fertilizer_facts(warehouse, updated_dir).pending == 4
    snapshot = dump_tables(spark, warehouse_dir)
    assert load_fertilizer_facts(warehouse, updated_dir).pending == 3
    assert dump_tables(spark, warehouse_dir) == snapshot
    assert collect_sorted_rows(
        warehouse.read(facts.FACTS), "beneficio_id", "load_run"
    ) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    ("job", "natural", "key"),
    [
        (star.date_dimension, "fecha", "tiempo_key"),
        (star.place_dimension, "ubicacion_id", "ubicacion_key"),
        (star.organization_dimension, "nombre", "organizacion_key"),
        (star.person_dimension, "persona_id", "persona_key"),
        (star.crop_dimension_load, "codigo_cultivo", "cultivo_key"),
    ],
)
def test_dimension_refresh_adds_members_and_preserves_surrogate_keys(
    spark, awkward_data, sample_data, warehouse_dir, job, natural, key
):
    initial_keys = set(
        collect_sorted_rows(job(spark, awkward_data, warehouse_dir), natural, key)
    )
    refreshed_df = job(spark, sample_data, warehouse_dir)
    assert initial_keys < set(collect_sorted_rows(refreshed_df, natural, key))
    assert is_unique_key(refreshed_df, natural) and is_unique_key(refreshed_df, key)


def test_dimension_refresh_overwrites_only_scd_type_1_attributes(
    spark, make_data, warehouse_dir
):
    def make_source_data(label: str, farm_hectares: int | None) -> str:
        return make_data(
            direccion=[{"canton": "daule", "recinto_comuna_sector": label}],
            canton_provincia=[{"canton": "DAULE", "provincia": label}],
            beneficiario=[{"cedula": label, "hectarias_totales": farm_hectares}],
        )

    for data_dir in (make_source_data("OLD", 3), make_source_data("NEW", None)):
        locations_df = star.place_dimension(spark, data_dir, warehouse_dir)
        persons_df = star.person_dimension(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(locations_df, "provincia", "comunidad") == [
        ("NEW", "OLD")
    ]
    assert collect_sorted_rows(persons_df, "cedula", "rango_hectarias") == [
        ("NEW", "NO ESPECIFICADO")
    ]


def test_incremental_fertilizer_load_matches_hand_computed_values(
    spark, make_data, warehouse_dir
):
    base_grant = {"tipo_beneficio": "Fertilizantes", "tipo_cultivo": "arroz "}
    priced_grant = base_grant | {"monto": 5}
    data_dir = make_data(
        beneficio=[
            base_grant
            | {
                "fecha_entrega": date(2023, 9, 6),
                "created_at": datetime(2023, 12, 31, 23, 59),
            },
            priced_grant
            | {"fecha_entrega": date(2022, 1, 2), "created_at": datetime(2024, 1, 1)},
            {"tipo_beneficio": "semillas"},
        ],
        beneficiario=[{"cedula": "A", "direccion_id": 1}],
        direccion=[{}],
        catalogo_cultivos=[{"codigo": "ARROZ"}],
    )
    loaded_df = star.fertilizer_star_incremental_load(spark, data_dir, warehouse_dir)
    columns = ("load_run", "valor_monetario", "dia_semana", "nombre_dia", "nombre_mes")
    assert collect_sorted_rows(loaded_df, *columns) == [
        (1, 0, 3, "Miércoles", "Septiembre"),
        (2, 5, 7, "Domingo", "Enero"),
    ]
    assert (
        Warehouse(spark, warehouse_dir)
        .read("dim_persona")
        .first()
        .es_beneficiario_semillas
    )


def test_report_reads_existing_star_schema_without_writing(
    spark, awkward_data, warehouse_dir
):
    first = collect_sorted_rows(
        star.star_crop_year_report(spark, awkward_data, warehouse_dir), "grants"
    )
    version = Warehouse(spark, warehouse_dir).version
    second = collect_sorted_rows(
        star.star_crop_year_report(spark, awkward_data, warehouse_dir), "grants"
    )
    assert (second, Warehouse(spark, warehouse_dir).version) == (first, version)


def test_daily_refresh_resumes_without_linking_orphaned_grants(
    spark, make_data, warehouse_dir, stopped_at
):
    delivery_date = date(2024, 5, 1)
    staged_row = {"cultivo": "arroz", "fecha_entrega": delivery_date}
    existing_grant = {"tipo_cultivo": "ARROZ", "fecha_entrega": delivery_date}
    data_dir = make_data(
        beneficio=[
            existing_grant | {"beneficiario_id": recipient_id}
            for recipient_id in range(1, 70_000)
        ],
        beneficiario=[{"cedula": "A", "direccion_id": 1}, {"cedula": "HOMELESS"}],
        direccion=[{}],
        catalogo_cultivos=[{"codigo": "ARROZ"}],
        stg_semilla=[staged_row | {"cedula": "A"}, staged_row | {"cedula": "HOMELESS"}],
        stg_fertilizante=[staged_row | {"cedula": "B"}],
        stg_plantas=[{"cedula": "B", "asociaciones": "COOP"}],
    )
    with stopped_at(facts.FACTS):
        star.staging_to_star_refresh(spark, data_dir, warehouse_dir)
    refreshed_df = star.staging_to_star_refresh(spark, data_dir, warehouse_dir)
    columns = "source cedula is_new_recipient es_beneficiario_semillas organizacion valor_monetario"
    assert collect_sorted_rows(refreshed_df, *columns.split()) == [
        ("beneficio", "A", False, True, "SIN ORGANIZACIÓN", None),
        ("stg_fertilizante", "B", True, False, "COOP", 0),
        ("stg_semilla", "A", False, True, "SIN ORGANIZACIÓN", None),
    ]
    assert Warehouse(spark, warehouse_dir).read("persona_resumen").count() == 2
