"""Tests for exactly-once stream processing across failures, restarts and batch replays."""

import json
import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from fieldgrant import streaming
from fieldgrant.plans.operational.loader import open_store
from fieldgrant.programs import PLANTS
from fieldgrant.sources import warehouse as warehouse_module
from fieldgrant.sources.filesystem import FileSystem
from fieldgrant.sources.ledger import ChangedInputError
from fieldgrant.sources.tables import read_table
from fieldgrant.sources.warehouse import Draft, Warehouse
from fieldgrant.streaming import runtime
from fieldgrant.streaming.loads import start_operational_load
from fieldgrant.streaming.runtime import read_inbox
from fieldgrant.streaming.views import new_recipients, start_recipient_register
from tests.comparison import diff_against_sql
from tests.tables import (
    is_unique_key,
    linked,
    count_orphans,
    make_feed_record,
    collect_sorted_rows,
)
from tests.test_star import DIMENSION_KEYS

GRANT = {"tipo_cultivo": "ARROZ", "fecha_entrega": date(2024, 5, 1), "monto": 1}


@pytest.fixture(scope="module")
def scattered(awkward_data, tmp_path_factory) -> str:
    """Copy `awkward_data`, splitting each streamed table into three files plus one duplicate."""
    data_dir = shutil.copytree(
        awkward_data, tmp_path_factory.mktemp("scattered") / "data"
    )
    for name in ("feed_records", "stg_semilla", "stg_fertilizante", "beneficio"):
        rows = pq.read_table(table_path := data_dir / f"{name}.parquet")
        table_path.unlink()
        table_path.mkdir()
        for file_index, offset in enumerate([1, 0, 2, 1]):
            pq.write_table(rows[offset::3], table_path / f"{file_index}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streaming.stream_staging_ingest, "file_accounts"),
        (streaming.stream_fact_append, "fact_beneficio_live"),
        (streaming.stream_recipient_register, "new_recipient_sightings"),
        (streaming.stream_monthly_totals, "monthly_totals"),
    ],
)
def test_stream_resumes_after_mid_batch_failure_and_deduplicates_redelivered_rows(
    spark, awkward_data, scattered, warehouse_dir, stopped_at, job, table
):
    with stopped_at(table, occurrence=2):
        job(spark, scattered, warehouse_dir)
    assert Warehouse(spark, warehouse_dir).has(table)
    assert (
        diff_against_sql(job(spark, scattered, warehouse_dir), job, awkward_data) == []
    )


@pytest.mark.parametrize(
    "job",
    [
        streaming.stream_fact_append,
        streaming.stream_recipient_register,
        streaming.stream_monthly_totals,
    ],
)
def test_batch_published_but_not_checkpointed_is_not_reapplied(
    spark, awkward_data, scattered, warehouse_dir, monkeypatch, job
):
    original_publish = FileSystem.publish

    def publish_then_fail(fs: FileSystem, source_path: str, path: str) -> None:
        original_publish(fs, source_path, path)
        if 1 in json.loads(fs.read_text(path))["batches"].values():
            raise InterruptedError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(FileSystem, "publish", publish_then_fail)
        job(spark, scattered, warehouse_dir)
    assert (
        diff_against_sql(job(spark, scattered, warehouse_dir), job, awkward_data) == []
    )


def test_streamed_grants_and_recipients_get_unique_unused_ids(
    spark, awkward_data, scattered, warehouse_dir, stopped_at
):
    job = streaming.stream_operational_load
    data_dir = linked(spark, scattered, warehouse_dir)
    with stopped_at("beneficio", occurrence=2):
        job(spark, data_dir, warehouse_dir)
    ledger_df = job(spark, data_dir, warehouse_dir)
    assert diff_against_sql(ledger_df, job, awkward_data) == []

    read_source = partial(read_table, spark, awkward_data)
    loaded_df = ledger_df.filter("status = 'ok'")
    recipients_df = loaded_df.select(
        "cedula", "stored_recipient_id", "recipient_id"
    ).distinct()
    new_recipients_df = recipients_df.filter("stored_recipient_id IS NULL")
    assert (
        is_unique_key(loaded_df, "grant_id")
        and is_unique_key(recipients_df, "cedula")
        and is_unique_key(recipients_df, "recipient_id")
    )
    assert (
        count_orphans(loaded_df, "grant_id", read_source("beneficio"))
        == loaded_df.count()
    )
    assert (
        count_orphans(new_recipients_df, "recipient_id", read_source("beneficiario"))
        == new_recipients_df.count()
        > 0
    )


def test_star_refresh_resumes_with_valid_foreign_keys(
    spark, awkward_data, scattered, warehouse_dir, stopped_at
):
    job = streaming.stream_star_refresh
    run_job = partial(job, spark, awkward_data, warehouse_dir, grants_dir=scattered)
    with stopped_at("fact_beneficio", occurrence=3):
        run_job()
    facts_before_restart = set(
        collect_sorted_rows(Warehouse(spark, warehouse_dir).read("fact_beneficio"))
    )
    assert diff_against_sql(run_job(), job, awkward_data) == []

    read = Warehouse(spark, warehouse_dir).read
    facts_df = read("fact_beneficio")
    rejects_df = read("fact_rejects_stream")
    assert facts_before_restart < set(collect_sorted_rows(facts_df))
    assert all(
        count_orphans(facts_df, key, read(table), key) == 0
        for table, key in DIMENSION_KEYS.items()
    )
    written_ids_df = facts_df.select("beneficio_id").union(
        rejects_df.select("beneficio_id")
    )
    assert collect_sorted_rows(written_ids_df) == collect_sorted_rows(
        read_table(spark, awkward_data, "beneficio"), "id"
    )


def test_star_refresh_extends_every_dimension_for_new_grants(
    spark, make_data, warehouse_dir
):
    initial_grant = GRANT | {"created_at": datetime(2023, 1, 1)}
    new_grant = {
        "beneficiario_id": 2,
        "tipo_cultivo": " soya",
        "fecha_entrega": date(2031, 1, 1),
    }
    tables = {
        "beneficio": [initial_grant, new_grant | {"tipo_beneficio": "fertilizantes"}],
        "beneficiario": [
            {"cedula": "A", "direccion_id": 1},
            {"cedula": "B", "direccion_id": 2},
        ],
        "direccion": [{}, {}],
        "beneficiario_asociacion": [{"asociacion": "OLD"}, {"asociacion": "NEW"}],
        "catalogo_cultivos": [{"codigo": "ARROZ"}, {"codigo": "SOYA"}],
    }
    for row_count in (1, 2):
        data_dir = make_data(
            **{name: rows[:row_count] for name, rows in tables.items()}
        )
        result_df = streaming.stream_star_refresh(spark, data_dir, warehouse_dir)
    columns = (
        "origin",
        "cedula",
        "es_beneficiario_semillas",
        "organizacion",
        "valor_monetario",
    )
    assert collect_sorted_rows(result_df, *columns) == [
        ("batch", "A", True, "OLD", 1),
        ("stream", "B", False, "NEW", 0),
    ]
    read = Warehouse(spark, warehouse_dir).read
    assert (
        count_orphans(
            read("fact_beneficio"), "tiempo_key", read("dim_tiempo"), "tiempo_key"
        )
        == 0
    )


@pytest.mark.parametrize(
    "layout", ["one file", "many files", "partitioned", "warehouse"]
)
def test_rows_added_between_runs_are_counted(
    spark, make_data, tmp_path, warehouse_dir, layout
):
    data_dir = make_data()
    table_path = Path(data_dir, "beneficio.parquet")
    if layout != "one file":
        data_dir = str(tmp_path / "growing")

    def extend_source_to(row_count: int) -> None:
        full_data_dir = make_data(beneficio=[GRANT] * row_count)
        new_rows_df = read_table(spark, full_data_dir, "beneficio").filter(
            f"id > {row_count - 2}"
        )
        if layout == "one file":
            shutil.copyfile(Path(full_data_dir, table_path.name), table_path)
        elif layout == "warehouse":
            with Warehouse(spark, data_dir).update() as txn:
                txn.append("beneficio", new_rows_df)
                if row_count == 6:
                    txn.compact("beneficio")
        else:
            partition_by = ["fecha_entrega"] if layout == "partitioned" else None
            new_rows_df.write.parquet(
                f"{data_dir}/{table_path.name}", "append", partition_by
            )

    for row_count in (2, 4, 6):
        extend_source_to(row_count)
        totals_df = streaming.stream_monthly_totals(spark, data_dir, warehouse_dir)
        assert collect_sorted_rows(totals_df, "month", "grants", "amount") == [
            (date(2024, 5, 1), row_count, row_count)
        ]


def test_table_without_files_produces_empty_totals(spark, warehouse_dir):
    with Warehouse(spark, warehouse_dir).update() as txn:
        open_store(txn, data_dir=None)
    assert streaming.stream_monthly_totals(
        spark, warehouse_dir, warehouse_dir
    ).isEmpty()


def test_batch_size_is_bounded_and_output_is_compacted(
    spark, awkward_data, scattered, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(warehouse_module, "SCATTERED_FOLDERS", 3)
    batch_ids = []
    original_finish_batch = Draft.finish_batch

    def record_and_finish_batch(txn: Draft, stream: str, batch_id: int) -> None:
        batch_ids.append(batch_id)
        original_finish_batch(txn, stream, batch_id)

    monkeypatch.setattr(Draft, "finish_batch", record_and_finish_batch)
    job = streaming.stream_fact_append
    assert (
        diff_against_sql(job(spark, scattered, warehouse_dir), job, awkward_data) == []
    )
    assert batch_ids == [0, 1, 2, 3]
    assert len(Warehouse(spark, warehouse_dir).folders("fact_beneficio_live")) == 1


@pytest.fixture
def deliver(spark, make_data, tmp_path: Path):
    """Return a helper that writes test rows to a new inbox file and reads the inbox as a stream."""

    def append_to_inbox(table: str, *rows: dict):
        inbox_dir = str(tmp_path / "inbox")
        read_table(spark, make_data(**{table: rows}), table).write.mode(
            "append"
        ).parquet(inbox_dir)
        return read_inbox(spark, inbox_dir, table)

    return append_to_inbox


def test_stream_compacts_fragmented_table_without_rewriting_linked_files(
    spark, make_data, warehouse_dir, deliver
):
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.update() as txn:
        txn.adopt(make_data(direccion=[{"id": 0}]), "direccion")
        linked_folders = txn.folders("direccion")
        for row_id in range(1, 17):
            txn.append("direccion", spark.range(row_id, row_id + 1, numPartitions=1))

    def append_batch(txn: Draft, batch_df) -> None:
        txn.append("direccion", batch_df)

    stream_df = deliver("direccion", {"id": 17})
    runtime.write_exactly_once(
        stream_df, warehouse, "addresses", append_batch
    ).awaitTermination()
    assert warehouse.folders("direccion")[:-1] == linked_folders
    assert collect_sorted_rows(warehouse.read("direccion"), "id") == [
        (row_id,) for row_id in range(18)
    ]


def test_register_keeps_lowest_id_when_rows_arrive_out_of_order(
    spark, empty_data, warehouse_dir, deliver
):
    warehouse = Warehouse(spark, warehouse_dir)
    recipients_df = read_table(spark, empty_data, "beneficiario")
    input_rows = [
        {"id": 5, "cedula": "A", "telefono": "555"},
        {"id": 2, "cedula": " A "},
    ]
    for row, expected in zip(input_rows, [(5, "555", 1), (2, None, 2)], strict=True):
        stream_df = deliver("stg_semilla", row)
        start_recipient_register(stream_df, warehouse, recipients_df).awaitTermination()
        register_df = new_recipients(warehouse)
        assert collect_sorted_rows(
            register_df, "first_id", "telefono", "deliveries"
        ) == [expected]
    assert len(warehouse.folders("new_recipient_sightings")) == len(input_rows)


def test_redelivered_row_creates_only_one_grant(spark, warehouse_dir, deliver):
    warehouse = Warehouse(spark, warehouse_dir)
    row = {"id": 1, "cedula": "A"}
    with warehouse.update() as txn:
        open_store(txn, data_dir=None)
    for _ in range(2):
        stream_df = deliver("stg_plantas", row, row)
        start_operational_load(stream_df, warehouse, PLANTS).awaitTermination()
    assert (
        warehouse.read("beneficio").count()
        == warehouse.read("load_ledger").count()
        == 1
    )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (streaming.stream_staging_ingest, "feed_records", "line"),
        (streaming.stream_operational_load, "stg_fertilizante", "cedula"),
        (streaming.stream_fact_append, "beneficio", "acta"),
        (streaming.stream_star_refresh, "beneficio", "tipo_cultivo"),
        (streaming.stream_recipient_register, "stg_semilla", "cedula"),
        (streaming.stream_monthly_totals, "beneficio", "tipo_cultivo"),
    ],
)
def test_changed_content_for_processed_id_is_rejected(
    spark, make_data, warehouse_dir, job, table, column
):
    base_row = (
        make_feed_record("PLANTAS", {"CEDULA": ""}) if table == "feed_records" else {}
    )
    data_dir, changed_dir = (
        make_data(**{table: [base_row | {column: value}]}) for value in ("A", "BB")
    )
    job(spark, data_dir, warehouse_dir)
    shutil.copyfile(
        Path(changed_dir, f"{table}.parquet"), Path(data_dir, f"{table}.parquet")
    )
    with pytest.raises(
        ChangedInputError, match="row 1 was streamed before with other content"
    ):
        job(spark, data_dir, warehouse_dir)


@pytest.mark.parametrize(
    ("job", "table", "total"),
    [
        (streaming.stream_monthly_totals, "monthly_totals", "grants"),
        (streaming.stream_recipient_register, "new_recipient_sightings", "deliveries"),
    ],
)
def test_single_file_stream_resumes_after_last_committed_range(
    spark, make_data, warehouse_dir, stopped_at, job, table, total
):
    data_dir = make_data(
        beneficio=[GRANT] * 9, stg_semilla=[{"cedula": cedula} for cedula in "ABC" * 3]
    )
    with stopped_at(table, occurrence=3):
        job(spark, data_dir, warehouse_dir)
    assert (
        Warehouse(spark, warehouse_dir).read(table).groupBy().sum(total).first()[0] == 6
    )
    assert job(spark, data_dir, warehouse_dir).groupBy().sum(total).first()[0] == 9


def test_register_deduplicates_using_only_the_state_store(
    spark, empty_data, warehouse_dir, deliver
):
    warehouse = Warehouse(spark, warehouse_dir)
    recipients_df = read_table(spark, empty_data, "beneficiario")

    def process_rows(*rows: dict) -> None:
        stream_df = deliver("stg_semilla", *rows)
        start_recipient_register(stream_df, warehouse, recipients_df).awaitTermination()

    high_id_row = {"id": 5, "cedula": "A"}
    low_id_row = {"id": 2, "cedula": "A", "genero": "F"}
    process_rows(high_id_row, high_id_row)
    for file in Path(warehouse_dir).glob(
        "writes/write=new_recipient_receipts-*/*.parquet"
    ):
        file.write_text("made unreadable for the test")
    process_rows(high_id_row, low_id_row)
    assert collect_sorted_rows(
        new_recipients(warehouse), "first_id", "genero", "deliveries"
    ) == [(2, "F", 2)]
    with pytest.raises(StreamingQueryException, match="row 5 was streamed before"):
        process_rows(high_id_row | {"telefono": "555"})


def test_rewritten_file_adds_only_new_rows_to_register(spark, make_data, warehouse_dir):
    rows = [{"id": row_id, "cedula": "A"} for row_id in (7, 5, 2)]
    data_dir = make_data(stg_semilla=rows[:2])
    updated_dir = make_data(stg_semilla=rows[1:])
    streaming.stream_recipient_register(spark, data_dir, warehouse_dir)
    shutil.copyfile(
        Path(updated_dir, "stg_semilla.parquet"), Path(data_dir, "stg_semilla.parquet")
    )
    register_df = streaming.stream_recipient_register(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(register_df, "first_id", "deliveries") == [(2, 3)]


def test_small_batch_pushes_down_key_filters_to_large_table_scans(
    spark, make_data, warehouse_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    existing_ids = range(1, 30_001)
    data_dir = make_data(
        beneficiario=[{"cedula": f"ID{n}"} for n in existing_ids],
        direccion=[{"canton": f"C{n}"} for n in existing_ids],
        beneficiario_asociacion=[{"asociacion": "COOP"} for _ in existing_ids],
        stg_fertilizante=[
            {"cedula": f"ID{n}", "canton": f"C{n}", "asociaciones": "COOP"}
            for n in (7, 30_001)
        ],
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(runtime, "MIN_BATCHES", 1)
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    ledger_df = streaming.stream_operational_load(session, data_dir, warehouse_dir)
    assert collect_sorted_rows(ledger_df, "id", "stored_recipient_id") == [
        (1, 7),
        (2, None),
    ]
    for key in ("cedula", "address_hash", "beneficiario_id"):
        assert f"In({key}, [" in "".join(plans)
    warehouse = Warehouse(spark, warehouse_dir)
    assert not warehouse.is_adopted("beneficiario")
    for table in ("beneficiario", "direccion", "beneficiario_asociacion"):
        assert warehouse.read(table).count() == len(existing_ids) + 1
