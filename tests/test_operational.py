"""Tests for the output, resumability and idempotency of the operational loads.

All people and ids are synthetic.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from fieldgrant.plans import operational, quality, star
from fieldgrant.plans.operational.loader import OPERATIONAL_TABLES
from fieldgrant.programs import PROGRAMS
from fieldgrant.sources.ledger import ChangedInputError
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import (
    dump_tables,
    is_unique_key,
    linked,
    count_orphans,
    make_feed_record,
    collect_sorted_rows,
)


def test_load_creates_only_missing_entities(spark, make_data, warehouse_dir):
    data_dir = make_data(
        direccion=[
            {"id": 4, "canton": "DAULE ", "parroquia": "", "coordenada_x": "6.1e5"}
        ],
        beneficiario=[{"id": 9, "cedula": "A"}],
        beneficiario_asociacion=[{"beneficiario_id": 9, "asociacion": "OLD"}],
        beneficio=[{"id": 50, "beneficiario_id": 9, "tipo_cultivo": "CAFE"}],
        stg_semilla=[
            {
                "cedula": " A",
                "nombres_apellidos": "OTHER",
                "organizacion": "OLD",
                "canton": "NOBOL",
            },
            {
                "cedula": "B",
                "nombres_apellidos": "FAILS",
                "edad": 3000,
                "anio": 2024,
                "canton": "X",
            },
            {
                "cedula": "B",
                "edad": 40,
                "anio": 2024,
                "canton": "DAULE",
                "coordenada_x": "610000",
            },
            {
                "cedula": "B",
                "nombres_apellidos": "LATE",
                "organizacion": "NEW",
                "canton": "NOBOL",
            },
            {"cedula": "C", "processed": True, "cultivo": "SOYA"},
        ],
    )
    operational.seed_staging_to_operational(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    recipients = warehouse.read("beneficiario")
    new_id = recipients.filter("cedula = 'B'").first().id

    columns = ("cedula", "nombres_completos", "fecha_nacimiento", "direccion_id")
    assert collect_sorted_rows(recipients, *columns) == [
        ("A", "STORED NAME", None, None),
        ("B", "NO_ESPECIFICADO", date(1984, 1, 1), 4),
    ]
    assert collect_sorted_rows(warehouse.read("direccion"), "canton") == [
        ("DAULE ",),
        ("NOBOL",),
    ]
    assert collect_sorted_rows(warehouse.read("beneficiario_asociacion")) == [
        (9, "OLD"),
        (new_id, "NEW"),
    ]
    assert collect_sorted_rows(warehouse.read("asociacion"), "nombre") == [
        ("NEW",),
        ("OLD",),
    ]
    assert collect_sorted_rows(warehouse.read("tipo_cultivo"), "nombre") == [
        ("CAFE",),
        ("NO_ESPECIFICADO",),
    ]
    assert collect_sorted_rows(warehouse.read("beneficio"), "beneficiario_id") == [
        (9,),
        (9,),
        (new_id,),
        (new_id,),
    ]
    failures = warehouse.read("load_ledger").filter("status = 'error'")
    assert collect_sorted_rows(failures, "id", "error_message") == [
        (2, "impossible birth year -976")
    ]


def test_dry_run_returns_counts_without_writing(spark, make_data, warehouse_dir):
    data_dir = make_data(
        stg_plantas=[{}, {"cultivo_1": " "}, {"processed": True}, {"processed": None}]
    )
    counts = operational.plant_staging_to_operational(
        spark, data_dir, warehouse_dir, dry_run=True
    )
    assert collect_sorted_rows(counts) == [("ok", "CACAO", 2)]
    assert not Path(warehouse_dir).exists()


def test_load_preserves_existing_rows_and_is_idempotent(
    spark, awkward_data, warehouse_dir
):
    load = operational.fertilizer_staging_to_operational
    outcomes = collect_sorted_rows(load(spark, awkward_data, warehouse_dir))
    snapshot = dump_tables(spark, warehouse_dir)
    for table in OPERATIONAL_TABLES:
        assert set(map(repr, read_table(spark, awkward_data, table).collect())) < set(
            snapshot[table]
        )
    assert collect_sorted_rows(load(spark, awkward_data, warehouse_dir)) == outcomes
    assert dump_tables(spark, warehouse_dir) == snapshot


def test_full_etl_resumes_after_interruption_and_leaves_warehouse_consistent(
    spark, awkward_data, warehouse_dir, stopped_at
):
    with stopped_at("beneficio"):
        operational.full_etl_run(spark, awkward_data, warehouse_dir)
    assert not Warehouse(spark, warehouse_dir).has("beneficio")
    resumed = operational.full_etl_run(spark, awkward_data, warehouse_dir)
    assert collect_sorted_rows(
        operational.full_etl_run(spark, awkward_data, warehouse_dir)
    ) == collect_sorted_rows(resumed)

    warehouse = Warehouse(spark, warehouse_dir)
    grants, recipients, addresses, memberships = map(warehouse.read, OPERATIONAL_TABLES)
    total = resumed.filter("program = 'TOTAL'").first()
    assert (
        total.staged == total.grants + total.failed and total.grants == grants.count()
    )
    assert (
        sum(warehouse.read(program.detail_table).count() for program in PROGRAMS)
        == total.grants
    )
    assert all(is_unique_key(table, "id") for table in (grants, recipients, addresses))
    assert is_unique_key(recipients, "cedula")
    assert count_orphans(grants, "beneficiario_id", recipients) == 0
    assert (
        count_orphans(grants, "tipo_cultivo", warehouse.read("tipo_cultivo"), "nombre")
        == 0
    )
    assert count_orphans(recipients, "direccion_id", addresses) == 0
    assert (
        count_orphans(memberships, "asociacion", warehouse.read("asociacion"), "nombre")
        == 0
    )
    assert dict(addresses.dtypes)["coordenada_x"] == "decimal(15,2)"

    progress = (
        quality.staging_status(spark, warehouse_dir).groupBy().sum("pending", "errors")
    )
    assert tuple(progress.first()) == (0, total.failed)


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (operational.recipient_register_merge, "beneficiario"),
        (operational.address_register_merge, "direccion"),
        (operational.association_membership_merge, "asociacion"),
    ],
)
def test_registry_merge_is_idempotent(spark, awkward_data, warehouse_dir, merge, table):
    merge(spark, awkward_data, warehouse_dir)
    snapshot = dump_tables(spark, warehouse_dir)
    merge(spark, awkward_data, warehouse_dir)
    assert dump_tables(spark, warehouse_dir) == snapshot
    assert is_unique_key(Warehouse(spark, warehouse_dir).read(table), "id")


def test_registry_merge_preserves_existing_ids_and_assigns_unused_ids(
    spark, awkward_data
):
    recipients = operational.recipient_register_merge(spark, awkward_data)
    assert is_unique_key(recipients, "recipient_id")
    assert recipients.filter(
        "source = 'beneficiario' AND recipient_id <> source_id"
    ).isEmpty()

    addresses = operational.address_register_merge(spark, awkward_data)
    inserted = addresses.filter("stored_id IS NULL")
    assert is_unique_key(addresses, "direccion_id")
    assert addresses.filter("stored_id <> direccion_id").isEmpty()
    assert (
        count_orphans(
            inserted, "direccion_id", read_table(spark, awkward_data, "direccion")
        )
        == inserted.count()
    )


def test_migration_and_relabelling_are_idempotent(spark, make_data, warehouse_dir):
    grants = [{"tipo_beneficio": tag, "monto": 5} for tag in ("ARROZ", "plantas")]
    data_dir = make_data(direccion=[{"coordenada_x": "612345.678E"}], beneficio=grants)
    for _ in range(2):
        addresses = operational.stored_coordinate_migration(
            spark, data_dir, warehouse_dir
        )
        tags = operational.program_tag_relabel(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(addresses, "coordenada_x") == [(Decimal("612345.68"),)]
    assert collect_sorted_rows(tags, "old_tag", "grants_updated") == [
        ("PLANTAS", 0),
        ("SEMILLAS", 0),
    ]
    relabelled = Warehouse(spark, warehouse_dir).read("beneficio")
    assert collect_sorted_rows(relabelled, "id", "monto") == [(1, 5), (2, 5)]


def test_integrity_check_raises_on_missing_tables_and_warns_on_violations(
    spark, make_data, tmp_path, caplog
):
    with pytest.raises(FileNotFoundError, match="beneficio, direccion"):
        operational.system_integrity_check(spark, str(tmp_path))
    operational.system_integrity_check(
        spark, make_data(beneficio=[{"tipo_cultivo": "ARROZ"}])
    )
    assert caplog.messages == ["grants_without_recipient: 1 of 1 rows"]


def test_changed_feed_is_rejected_and_truncated_feed_still_reconciles(
    spark, make_data, warehouse_dir
):
    def run_etl(cedulas: str) -> list[tuple]:
        data_dir = make_data(
            feed_records=[
                make_feed_record("PLANTAS", {"CEDULA": cedula}) for cedula in cedulas
            ]
        )
        report = operational.full_etl_run(spark, data_dir, warehouse_dir).filter(
            "program = 'TOTAL'"
        )
        return collect_sorted_rows(report, "staged", "grants", "failed", "success_pct")

    assert run_etl("ABC") == [(3, 3, 0, 100)]
    with pytest.raises(
        ChangedInputError, match="of stg_plantas was loaded with other content"
    ):
        run_etl("XY")
    assert read_table(spark, warehouse_dir, "stg_plantas").filter("processed").isEmpty()
    assert run_etl("AB") == [(2, 2, 0, 100)]


@pytest.mark.parametrize(
    "merge",
    [operational.recipient_register_merge, operational.association_membership_merge],
)
def test_merged_recipients_have_address_and_load_into_star_schema(
    spark, make_data, warehouse_dir, merge
):
    row = {
        "cedula": "A",
        "canton": "DAULE",
        "cultivo": "ARROZ",
        "fecha_entrega": date(2024, 1, 1),
    }
    data_dir = make_data(
        stg_semilla=[row],
        catalogo_cultivos=[{"codigo": "ARROZ"}],
        canton_provincia=[{"canton": "DAULE", "provincia": "GUAYAS"}],
    )
    merge(spark, linked(spark, data_dir, warehouse_dir), warehouse_dir)
    facts = star.staging_to_star_refresh(spark, warehouse_dir, warehouse_dir)
    assert collect_sorted_rows(facts, "cedula", "provincia") == [("A", "GUAYAS")]


def test_existing_addresses_are_parsed_only_on_initial_load(
    spark, make_data, warehouse_dir
):
    rows = [{"cedula": "A", "canton": "NOBOL"}, {"cedula": "B", "canton": "C7"}]
    data_dir = make_data(
        direccion=[{"canton": f" C{n}"} for n in range(1, 5000)], stg_plantas=rows[:1]
    )
    operational.plant_staging_to_operational(spark, data_dir, warehouse_dir)
    Path(data_dir, "direccion.parquet").write_text("made unreadable for the test")
    operational.plant_staging_to_operational(
        spark, make_data(stg_plantas=rows), warehouse_dir
    )
    recipients = Warehouse(spark, warehouse_dir).read("beneficiario")
    assert recipients.filter("cedula = 'B'").first().direccion_id == 7
