"""Tests for the tables staging loads write, beyond their return values. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from fieldgrant.plans import operational, staging
from fieldgrant.plans.staging.load import LowVolumeError, refresh_staging
from fieldgrant.sources.feeds import SHEETS
from fieldgrant.sources.tables import link_tables, read_table
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import dump_tables, make_feed_record, collect_sorted_rows


def test_bad_records_are_quarantined_with_line_and_reason(
    spark, make_data, warehouse_dir
):
    data_dir = make_data(
        feed_records=[
            make_feed_record(
                "SEMILLAS",
                {"NOTA": "?", " FECHA DE ENTREGA ": "3/4/2024", "CANTON": " Daule"},
            ),
            make_feed_record("SEMILLAS", {"FECHA DE ENTREGA": "ayer"}),
            make_feed_record("SEMILLAS", {"CANTON": " ", "EDAD": ""}),
            {"feed": "SEMILLAS", "header": "CANTON,EDAD", "line": "cut short"},
        ]
    )
    staged_df = staging.seed_sheet_to_staging(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(staged_df, "id", "canton", "fecha_entrega") == [
        (1, " Daule", date(2024, 3, 4))
    ]
    quarantine_df = Warehouse(spark, warehouse_dir).read("quarantine_semillas")
    assert collect_sorted_rows(quarantine_df, "id", "line", "reject_reason") == [
        (2, "ayer", "fecha_entrega"),
        (4, "cut short", "malformed"),
    ]


def test_default_year_applies_only_when_column_is_missing(spark, make_data):
    name = {"APELLIDOS Y NOMBRES": "PAZ ANA"}
    sheet_rows = [name, name | {"AÑO": ""}, name | {"AÑO": "2021.0"}]
    data_dir = make_data(
        feed_records=[make_feed_record("FERTILIZANTES", cells) for cells in sheet_rows]
    )
    staged_df = staging.fertilizer_sheet_to_staging(spark, data_dir)
    assert collect_sorted_rows(staged_df, "id", "anio") == [(1, 2024), (3, 2021)]


def test_plant_sheets_accept_decimal_comma_only_in_price(spark, make_data):
    cells = {"PRECIO UNITARIO": "0,6545", "HECTAREAS": "1,5", "CANTON": " =B2"}
    staged_df = staging.plant_sheet_to_staging(
        spark, make_data(feed_records=[make_feed_record("PLANTAS", cells)])
    )
    assert collect_sorted_rows(staged_df, "precio_unitario", "hectareas", "canton") == [
        (Decimal("0.655"), None, None)
    ]


def test_refresh_is_idempotent_and_reports_written_row_counts(
    spark, awkward_data, warehouse_dir
):
    staging.load_all_staging(spark, awkward_data, warehouse_dir)
    snapshot = dump_tables(spark, warehouse_dir)
    report_df = staging.load_all_staging(
        spark, awkward_data, warehouse_dir, min_staged_rows=10
    )
    assert dump_tables(spark, warehouse_dir) == snapshot
    stats_by_feed = {row.feed: row for row in report_df.collect()}
    for sheet in SHEETS:
        stats = stats_by_feed[sheet.name]
        assert stats.volume_ok and stats.staged == len(snapshot[sheet.table])
        assert stats.malformed + stats.rejected == len(snapshot[sheet.quarantine_table])


def test_failed_feed_does_not_block_other_feeds(
    spark, awkward_data, warehouse_dir, stopped_at
):
    with stopped_at("stg_plantas"):
        staging.load_all_staging(spark, awkward_data, warehouse_dir)
    staged_tables = [
        name
        for name in Warehouse(spark, warehouse_dir).names()
        if name.startswith("stg_")
    ]
    assert staged_tables == ["stg_fertilizante", "stg_mecanizacion", "stg_semilla"]


def test_stop_on_low_volume_aborts_refresh_before_commit(
    spark, empty_data, warehouse_dir
):
    records_df = read_table(spark, empty_data, "feed_records")
    with pytest.raises(LowVolumeError, match="0 rows staged"):
        refresh_staging(
            Warehouse(spark, warehouse_dir), records_df, stop_on_low_volume=True
        )
    assert Warehouse(spark, warehouse_dir).names() == []


def test_appending_csv_export_to_sheet_rows_is_idempotent(
    spark, make_data, warehouse_dir
):
    sheet_record = make_feed_record("SEMILLAS", {"EDAD": "30"})
    csv_record = make_feed_record("SEMILLAS_CSV", {"edad": "40"})
    data_dir = make_data(
        feed_records=[
            sheet_record,
            csv_record,
            make_feed_record("SEMILLAS_CSV", {"anio": "?", "edad": " "}),
        ]
    )
    staging.seed_sheet_to_staging(spark, data_dir, warehouse_dir)
    for _ in range(2):
        loaded_df = staging.seed_csv_to_staging(
            spark, data_dir, warehouse_dir, append=True
        )
    expected = [(1, 30, None), (2, 40, None), (3, None, "edad")]
    assert collect_sorted_rows(loaded_df, "id", "edad", "reject_reason") == expected


def test_append_to_prebuilt_staging_table_is_rejected(spark, make_data, warehouse_dir):
    data_dir = make_data(stg_semilla=[{"cedula": "A"}])
    link_tables(Warehouse(spark, warehouse_dir), data_dir)
    with pytest.raises(ValueError, match="no record ids"):
        staging.seed_csv_to_staging(spark, data_dir, warehouse_dir, append=True)


def test_sheet_cannot_overwrite_already_loaded_prebuilt_table(
    spark, make_data, warehouse_dir
):
    data_dir = make_data(stg_semilla=[{"cedula": "A"}])
    operational.seed_staging_to_operational(spark, data_dir, warehouse_dir)
    with pytest.raises(ValueError, match="no record ids"):
        staging.seed_sheet_to_staging(spark, data_dir, warehouse_dir)


def test_reconciliation_detects_swapped_values_when_totals_match(
    spark, make_data, warehouse_dir
):
    def make_sheet_data(*areas: str) -> str:
        return make_data(
            feed_records=[
                make_feed_record("SEMILLAS", {"HECTAREAS": area}) for area in areas
            ]
        )

    assert (
        staging.hectare_reconciliation(
            spark, make_sheet_data("0.1", "0.2"), warehouse_dir
        )
        .first()
        .ok
    )
    result = staging.hectare_reconciliation(
        spark, make_sheet_data("0.2", "0.1"), warehouse_dir
    ).first()
    assert (result.source_sum, result.changed, result.ok) == (
        result.target_sum,
        2,
        False,
    )


def test_reconciliation_ignores_prebuilt_staging_table(spark, make_data, warehouse_dir):
    sheet_records = [make_feed_record("SEMILLAS", {"HECTAREAS": "1.5"})]
    data_dir = make_data(
        feed_records=sheet_records, stg_semilla=[{"hectarias_beneficiadas": 9}]
    )
    link_tables(Warehouse(spark, warehouse_dir), data_dir)
    assert (
        staging.hectare_reconciliation(spark, warehouse_dir, warehouse_dir).first().ok
    )
    assert (
        read_table(spark, warehouse_dir, "stg_semilla").first().hectarias_beneficiadas
        == 9
    )
