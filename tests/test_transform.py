"""Tests for cleaning and validation invariants and entity tables. All data is synthetic."""

import logging
from datetime import date

import pytest

from fieldgrant.plans import transform
from fieldgrant.plans.transform import cleaning
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import is_unique_key, count_orphans, collect_sorted_rows


@pytest.mark.parametrize(
    ("clean", "table"),
    [
        (cleaning.clean_seeds, "stg_semilla"),
        (cleaning.clean_fertilizer, "stg_fertilizante"),
    ],
)
def test_cleaning_is_idempotent(spark, awkward_data, clean, table):
    cleaned_df = clean(read_table(spark, awkward_data, table)).drop("corrections")
    assert collect_sorted_rows(
        clean(cleaned_df), *cleaned_df.columns
    ) == collect_sorted_rows(cleaned_df)


def test_valid_date_range_is_relative_to_reporting_date(spark, make_data):
    data_dir = make_data(stg_semilla=[{"fecha_retiro": date(2028, 1, 1)}])
    assert transform.seed_cleaning(spark, data_dir).first().fecha_retiro is None
    assert (
        transform.seed_cleaning(spark, data_dir, date(2027, 1, 1)).first().fecha_retiro
        is not None
    )


def test_cap_area_limits_area_to_farm_size(spark, make_data):
    rows = [
        {"hectarias_beneficiadas": 5, "hectarias_totales": farm_hectares}
        for farm_hectares in (2, 9, None)
    ]
    capped_df = transform.seed_cleaning(
        spark, make_data(stg_semilla=rows), cap_area=True
    )
    assert collect_sorted_rows(capped_df, "id", "hectarias_beneficiadas") == [
        (1, 2),
        (2, 5),
        (3, 5),
    ]


def test_fertilizer_cleaning_logs_correction_counts(spark, make_data, caplog):
    row = {
        "nombres_apellidos": "ana",
        "canton": " x",
        "genero": "MASCULINO",
        "edad": 130,
    }
    with caplog.at_level(logging.INFO, "fieldgrant"):
        transform.fertilizer_cleaning(spark, make_data(stg_fertilizante=[row]))
    for expected in (
        "'corrected_text': 2",
        "'corrected_gender': 0",
        "'corrected_age': 1",
    ):
        assert expected in caplog.text


def test_lenient_validation_splits_rows_and_counts_warnings(
    spark, make_data, warehouse_dir, caplog
):
    numeric_fields = {
        "hectarias_beneficiadas": 2,
        "precio_unitario": 50,
        "inversion": 80,
        "coordenada_x": "?",
    }
    rows = [
        {"cedula": "912345678", "nombres_apellidos": "ANA", **numeric_fields},
        {"cedula": "12"},
    ]
    with caplog.at_level(logging.INFO, "fieldgrant"):
        transform.flexible_validation(spark, make_data(stg_semilla=rows), warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    valid_df = warehouse.read("seed_lenient_valid")
    assert collect_sorted_rows(valid_df, "id", "cedula_corregida") == [
        (1, "0912345678")
    ]
    assert collect_sorted_rows(
        warehouse.read("seed_lenient_invalid"), "id", "errors"
    ) == [(2, ["CEDULA", "SIN_NOMBRE"])]
    assert (
        "50.0% of 2 rows are valid" in caplog.text
        and "'year_warnings': 0" in caplog.text
    )
    for metric in (
        "ids_corrected",
        "check_digit_warnings",
        "amount_warnings",
        "coordinate_warnings",
    ):
        assert f"'{metric}': 1" in caplog.text


def test_seed_benefits_have_valid_foreign_keys_and_row_counts_reconcile(
    spark, awkward_data, warehouse_dir
):
    benefits_df = transform.seed_transform_job(spark, awkward_data, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    foreign_keys = {
        "person_first_id": ("seed_persons", "first_id"),
        "place_key": ("seed_places", "place_key"),
        "organizacion": ("seed_organizations", "nombre"),
        "tipo_cultivo": ("seed_crops", "codigo_cultivo"),
    }
    for foreign_key, (table, key) in foreign_keys.items():
        assert is_unique_key(warehouse.read(table), key)
        assert (
            count_orphans(
                benefits_df.dropna(subset=foreign_key),
                foreign_key,
                warehouse.read(table),
                key,
            )
            == 0
        )
    persons_with_land_df = warehouse.read("seed_persons").filter(
        "hectarias_totales > 0"
    )
    assert collect_sorted_rows(
        warehouse.read("seed_recipients"), "person_key"
    ) == collect_sorted_rows(persons_with_land_df, "person_key")

    pending_df = read_table(spark, awkward_data, "stg_semilla").filter("NOT processed")
    missing_name_df = warehouse.read("seed_valid").filter(
        "coalesce(nombres_apellidos, 'NULL') = 'NULL'"
    )
    invalid_df = warehouse.read("seed_invalid")
    assert (
        benefits_df.count() + missing_name_df.count() + invalid_df.count()
        == pending_df.count()
    )


def test_fertilizer_entity_deduplication_keeps_first_row(
    spark, make_data, warehouse_dir
):
    rows = [
        {"cedula": "0912345675001", "nombres_apellidos": "first", "cultivo": "cafe"},
        {"cedula": "0912345675", "nombres_apellidos": "second", "cultivo": "yuca"},
    ]
    cacao = {"codigo": "CACAO", "atributos": '{"clasificacion_economica": "EXPORT"}'}
    data_dir = make_data(stg_fertilizante=rows, catalogo_cultivos=[cacao])
    transform.fertilizer_transform_job(spark, data_dir, warehouse_dir)
    read = Warehouse(spark, warehouse_dir).read
    assert collect_sorted_rows(
        read("fertilizer_persons"), "cedula", "nombres_apellidos"
    ) == [("0912345675", "FIRST")]
    assert collect_sorted_rows(
        read("fertilizer_crops"), "codigo_cultivo", "clasificacion_economica"
    ) == [
        ("CACAO", "EXPORT"),
        ("YUCA", "NO_CLASIFICADO"),
    ]
    assert (
        collect_sorted_rows(read("fertilizer_benefits"), "tipo_beneficio")
        == [("FERTILIZANTES",)] * 2
    )
