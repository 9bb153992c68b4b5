"""Tests for data quality jobs whose results cannot be expressed in SQL. All data is synthetic."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq

from fieldgrant.plans import quality
from fieldgrant.programs import PROGRAMS
from fieldgrant.sources.schemas import table_path
from tests.tables import collect_sorted_rows

CROPS = ["ARROZ", "MAIZ", "CACAO", "SOYA"]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def accuracy_over_baseline(spark, data_dir: str) -> float:
    """Return the held-out accuracy minus that of a per-canton majority-class baseline."""
    cantons = {row["id"]: row["canton"] for row in read_rows(data_dir, "direccion")}
    canton_by_recipient = {
        row["id"]: cantons.get(row["direccion_id"])
        for row in read_rows(data_dir, "beneficiario")
    }
    train_counts, held_out = defaultdict(Counter), []
    for grant in read_rows(data_dir, "beneficio"):
        canton, crop = (
            canton_by_recipient.get(grant["beneficiario_id"]),
            grant["tipo_cultivo"],
        )
        if crop in (None, "NO_ESPECIFICADO"):
            continue
        if grant["id"] % 5 == 0:
            held_out.append((canton, crop))
        else:
            for group in {canton, None}:
                train_counts[group][crop] += 1
    top_crops = {
        group: max(sorted(crops), key=crops.get)
        for group, crops in train_counts.items()
    }
    baseline_hits = sum(
        top_crops.get(canton, top_crops[None]) == crop for canton, crop in held_out
    )

    predictions = quality.missing_crop_prediction(spark, data_dir).collect()
    assert {row.predicted_crop for row in predictions} <= set(train_counts[None])
    model_hits = sum(row.predicted_crop == row.actual_crop for row in predictions)
    return (model_hits - baseline_hits) / len(held_out)


def make_crop_data(make_data, pick_crop) -> str:
    """Generate 1,500 recipients in four cantons with four grants each, labelled by `pick_crop`."""
    return make_data(
        direccion=[{"id": canton, "canton": f"C{canton}"} for canton in range(4)],
        beneficiario=[
            {"id": n, "cedula": str(n), "direccion_id": n % 4} for n in range(1_500)
        ],
        beneficio=[
            {"id": n, "beneficiario_id": n // 4, "tipo_cultivo": pick_crop(n, n // 4)}
            for n in range(6_000)
        ],
    )


def test_predictions_beat_canton_baseline_on_sample_data(spark, sample_data):
    assert accuracy_over_baseline(spark, sample_data) > 0.05


def test_predictions_fall_back_to_canton_when_recipient_history_is_uninformative(
    spark, make_data
):
    rng = random.Random(7)

    def pick_crop(_grant_id: int, recipient_id: int) -> str:
        return rng.choice([*CROPS, CROPS[recipient_id % 4]])

    assert accuracy_over_baseline(spark, make_crop_data(make_data, pick_crop)) > -0.01


def test_held_out_labels_do_not_leak_into_predictions(spark, make_data):
    def predict(held_out_crop: str) -> list[tuple]:
        data_dir = make_crop_data(
            make_data,
            lambda n, recipient_id: CROPS[recipient_id % 3] if n % 5 else held_out_crop,
        )
        return collect_sorted_rows(
            quality.missing_crop_prediction(spark, data_dir), "id", "predicted_crop"
        )

    expected = [(n, CROPS[n // 4 % 3]) for n in range(0, 6_000, 5)]
    assert predict("ARROZ") == predict("UNSEEN") == expected


def test_unknown_recipient_gets_most_frequent_crop_or_null_without_training_data(
    spark, make_data
):
    orphan_grant = {"id": 9, "beneficiario_id": 77, "tipo_beneficio": "OTHER"}
    labelled_dir = make_data(
        beneficio=[{"tipo_cultivo": crop} for crop in ("MAIZ", "CACAO")]
        + [orphan_grant]
    )
    assert (
        quality.missing_crop_prediction(spark, labelled_dir).first().predicted_crop
        == "CACAO"
    )
    unlabelled_dir = make_data(beneficio=[orphan_grant])
    assert collect_sorted_rows(
        quality.missing_crop_prediction(spark, unlabelled_dir)
    ) == [(9, "unlabelled", None, None)]


def test_identity_clusters_link_transitively_and_ignore_placeholder_id(
    spark, make_data
):
    ids = [f"09{n * 37 % 41:08d}" for n in range(41)]
    chain = [
        {"cedula": ids[(n + 1) // 2], "nombres_apellidos": f"NAME {n // 2}"}
        for n in range(80)
    ]
    placeholder_rows = [
        {"cedula": "9999999999", "nombres_completos": name}
        for name in ("A", "B", "null")
    ]
    clusters = quality.identity_clusters(
        spark, make_data(stg_semilla=chain, stg_plantas=placeholder_rows)
    )
    assert collect_sorted_rows(clusters.drop("source", "id").distinct()) == [
        *(("stg_plantas", n, 1, 0) for n in (1, 2, 3)),
        ("stg_semilla", 1, 80, 41),
    ]


def test_column_profile_matches_reference_counts(spark, awkward_data):
    expected = []
    for program in PROGRAMS:
        rows = read_rows(awkward_data, program.staging_table)
        for column in rows[0]:
            values = [row[column] for row in rows if row[column] is not None]
            non_blank = sum(bool(str(value).strip()) for value in values)
            expected.append(
                (program.staging_table, column, len(rows), len(values), non_blank)
            )
    profile = quality.staging_column_profile(spark, awkward_data)
    assert collect_sorted_rows(profile.drop("data_type", "filled_pct")) == sorted(
        expected
    )
    assert profile.filter("column_name = 'cu_ha'").first().data_type == "decimal(10,2)"


def test_metrics_are_compared_with_previous_stored_run(spark, make_data, warehouse_dir):
    late_grant = {"monto": 5, "created_at": datetime(2025, 6, 1)}
    for grants in ([{"monto": 15}, late_grant], [{"monto": 30}]):
        comparison = quality.run_over_run_metrics(
            spark, make_data(beneficio=grants), warehouse_dir
        )
    assert collect_sorted_rows(comparison.filter("metric = 'seed_amount'")) == [
        ("seed_amount", 20, 30, 10, 50.0)
    ]
