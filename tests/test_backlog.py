"""Tests for loading a backlog in bounded batches. All people and ids are fictional."""

import random
from bisect import bisect_left
from itertools import groupby
from pathlib import Path

import pytest

from fieldgrant.operators import batching
from fieldgrant.operators.batching import compute_id_ranges
from fieldgrant.plans import operational
from fieldgrant.plans.operational import loader
from fieldgrant.programs import PLANTS, PROGRAMS
from fieldgrant.sources.deliveries import read_deliveries
from fieldgrant.sources.warehouse import Warehouse
from tests.tables import is_unique_key, collect_sorted_rows

BATCH_SIZES = {program.tag: 2 for program in PROGRAMS}


@pytest.mark.parametrize(
    ("max_rows", "min_ranges"), [(7, 1), (20, 1), (50, 1), (1000, 3)]
)
def test_ranges_are_exact_for_sparse_unsorted_ids(spark, max_rows, min_ranges):
    ids = [*random.Random(0).sample(range(-(10**12), 10**12), 48), -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    range_size = min(max_rows, -(-50 // min_ranges))
    expected = [
        sorted(ids)[start : start + range_size] for start in range(0, 50, range_size)
    ]
    ranges = compute_id_ranges(df, max_rows, min_ranges)
    assert [
        [row_id for (row_id,) in collect_sorted_rows(id_range.rows)]
        for id_range in ranges
    ] == expected
    assert [id_range.remaining for id_range in ranges] == [
        *range(50 - range_size, 0, -range_size),
        0,
    ]
    assert compute_id_ranges(df.limit(0), max_rows, min_ranges) == []


@pytest.mark.parametrize(
    "ids",
    [
        [*range(3000), 2**62],
        [*range(2000), *[777] * 1000],
        [5] * 900,
        [
            sign * 2**power + n
            for sign in (1, -1)
            for power in range(63)
            for n in range(20)
        ],
    ],
    ids=["outlier", "hot id", "one id", "clusters"],
)
def test_ranges_for_skewed_ids_match_sort_based_reference(spark, ids):
    sorted_ids = sorted(ids)
    expected_batches = (
        list(batch)
        for _, batch in groupby(sorted_ids, lambda n: bisect_left(sorted_ids, n) // 700)
    )
    ranges = compute_id_ranges(
        spark.createDataFrame([(row_id,) for row_id in ids], "id long"), 700
    )
    assert [
        (id_range.first_id, id_range.last_id, id_range.size) for id_range in ranges
    ] == [(batch[0], batch[-1], len(batch)) for batch in expected_batches]


def test_uniform_ids_are_split_without_materializing(spark, monkeypatch):
    monkeypatch.setattr(
        batching, "materialize", lambda df: pytest.fail("ids were written")
    )
    ranges = compute_id_ranges(spark.range(1, 600_001), 250_000)
    assert [id_range.last_id for id_range in ranges] == [250_000, 500_000, 600_000]


def test_batched_load_resumes_and_matches_unbatched_load(
    spark, make_data, warehouse_dir, stopped_at
):
    cedulas = {40: "A", 3: "B", 17: "A", 9: "OLD", 25: None, 31: "B"}
    rows = [
        {"id": n, "cedula": cedula, "nombres_completos": f"ROW {n}"}
        for n, cedula in cedulas.items()
    ]
    data_dir = make_data(stg_plantas=rows, beneficiario=[{"cedula": "OLD"}])
    load = operational.plant_staging_to_operational
    with stopped_at("beneficio", occurrence=2):
        load(spark, data_dir, warehouse_dir, max_rows=2)
    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_sorted_rows(warehouse.read("load_ledger"), "id") == [(3,), (9,)]
    assert loader.high_water_marks(warehouse) == {"stg_plantas": 9}
    pending_df = loader.filter_unloaded_deliveries(
        warehouse, read_deliveries(spark, data_dir, [PLANTS]), [PLANTS]
    )
    assert not any("load_ledger" in path for path in pending_df.inputFiles())

    assert collect_sorted_rows(
        load(spark, data_dir, warehouse_dir, max_rows=2)
    ) == collect_sorted_rows(load(spark, data_dir))
    assert Warehouse(spark, warehouse_dir).version == 3


def test_loads_late_arriving_row_below_high_water_mark(spark, make_data, warehouse_dir):
    for ids in ([5], [2, 5, 8]):
        data_dir = make_data(stg_plantas=[{"id": row_id} for row_id in ids])
        journal_df = operational.backlog_batch_load(spark, data_dir, warehouse_dir)
    columns = ("batch_no", "first_id", "last_id", "grants")
    assert collect_sorted_rows(journal_df, *columns) == [(1, 5, 5, 1), (2, 2, 8, 2)]


def test_journal_matches_expected_after_interrupted_load(
    spark, make_data, warehouse_dir, stopped_at
):
    failing_fields = {"edad": 3000, "anio": 2024, "precio_unitario": 99}
    data_dir = make_data(
        beneficiario=[{"cedula": "OLD"}],
        beneficiario_asociacion=[{"asociacion": "KNOWN"}],
        direccion=[{}],
        stg_semilla=[
            {"id": 50, "cedula": "C", "canton": "NOBOL", "organizacion": "NEW"},
            {"id": 10, "cedula": "OLD", "organizacion": "KNOWN", "precio_unitario": 5},
            {
                "id": 11,
                "cedula": "B",
                "canton": "NOBOL",
                "organizacion": "NEW",
                **failing_fields,
            },
            {"id": 12, "cedula": "X", "processed": True},
            {"id": 20, "cedula": "B", "canton": "NOBOL", "precio_unitario": 1},
            {"id": 30, "cedula": " B", "canton": "DAULE", "precio_unitario": 2},
        ],
        stg_mecanizacion=[{"cedula": "C", "canton": "DAULE", "agrupacion": "NEW"}],
    )

    def load_backlog(max_rows: int):
        return operational.backlog_batch_load(
            spark, data_dir, warehouse_dir, max_rows, BATCH_SIZES
        )

    with stopped_at("load_journal", occurrence=2):
        load_backlog(max_rows=5)
    assert collect_sorted_rows(
        Warehouse(spark, warehouse_dir).read("load_journal"), "batch_no"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(load_backlog(max_rows=1)) == [
        ("stg_mecanizacion", 1, 1, 1, 1, 0, 0, 0, 0, 0, 0),
        ("stg_semilla", 1, 10, 11, 1, 1, 5, 0, 0, 0, 3),
        ("stg_semilla", 2, 20, 30, 2, 0, 3, 1, 2, 0, 1),
        ("stg_semilla", 3, 50, 50, 1, 0, 0, 1, 0, 1, 0),
    ]
    grants_df = Warehouse(spark, warehouse_dir).read("beneficio")
    assert is_unique_key(grants_df, "id") and grants_df.count() == 5

    files_before = set(Path(warehouse_dir).rglob("*"))
    load_backlog(max_rows=1)
    assert set(Path(warehouse_dir).rglob("*")) == files_before


def test_empty_backlog_does_not_create_warehouse(spark, empty_data, warehouse_dir):
    assert operational.backlog_batch_load(spark, empty_data, warehouse_dir).isEmpty()
    assert not Path(warehouse_dir).exists()
