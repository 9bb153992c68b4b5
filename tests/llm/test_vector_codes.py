"""Tests for product quantization against a pure-Python reference. All vectors are synthetic."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldgrant.llm.queries import vector_codes
from fieldgrant.llm.slice_search import SliceIndex
from fieldgrant.llm.vector_codes import (
    Codebooks,
    decode_vector,
    encode_vectors,
    train_codebooks,
)
from tests.llm.corpora import physical_plan, sample_rows, with_clashing_columns
from tests.tables import collect_sorted_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def table(rows):
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, SCHEMA)


def nearest(centroids, point):
    distances = (
        sum((a - b) ** 2 for a, b in zip(centroid, point, strict=True))
        for centroid in centroids
    )
    return min(
        (distance, centroid_id) for centroid_id, distance in enumerate(distances)
    )


def brute_force(rows):
    def has_valid_embedding(row):
        vector = row["embedding"]
        return vector and all(x is not None and math.isfinite(x) for x in vector)

    valid_rows = sorted(
        filter(has_valid_embedding, rows), key=lambda row: row["vec_id"]
    )
    codes = [""] * len(valid_rows)
    errors = [0] * len(valid_rows)
    components = []
    for subspace in range(16):
        subvectors = (
            np.split(np.array(row["embedding"]), 16)[subspace] for row in valid_rows
        )
        points = [[math.floor(256 * x) for x in subvector] for subvector in subvectors]
        centroids = points[:64]
        for _ in range(2):
            assignments = [nearest(centroids, point)[1] for point in points]
            for centroid_id in set(assignments):
                cluster = [
                    point
                    for point, assigned in zip(points, assignments, strict=True)
                    if assigned == centroid_id
                ]
                centroids[centroid_id] = [
                    sum(axis) // len(cluster) for axis in zip(*cluster, strict=True)
                ]
        components += [x for centroid in centroids for x in centroid]
        for i, point in enumerate(points):
            distance, centroid_id = nearest(centroids, point)
            codes[i] += f"{centroid_id:02x}"
            errors[i] += distance
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors, strict=True):
        error_by_label[row["label"]] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return [
        (row["vec_id"], code, error, error_by_label[row["label"]], digest)
        for row, code, error in zip(valid_rows, codes, errors, strict=True)
    ]


@pytest.mark.parametrize("spread", [1, 3, 100, 250_000_000])
@pytest.mark.parametrize(
    ("size", "width"), [(1, 1), (2, 3), (63, 8), (64, 4), (65, 2), (256, 4)]
)
def test_nearest_matches_exhaustive_search_including_ties(size, width, spread):
    rng = np.random.default_rng(size)
    centroids = rng.integers(-spread, spread, (size, width))
    points = np.vstack([centroids, rng.integers(-2 * spread, 2 * spread, (200, width))])
    centroid_ids, distances = SliceIndex(centroids).nearest(points)
    expected = [nearest(centroids.tolist(), point) for point in points.tolist()]
    assert list(zip(distances.tolist(), centroid_ids.tolist(), strict=True)) == expected


@pytest.mark.parametrize("size", [64, 192])
def test_bitmask_selects_exactly_the_centroids_within_hypercube(size):
    rng = np.random.default_rng(0)
    centroids, points = rng.integers(-9, 9, (2, size, 3))
    radii = rng.integers(0, 9, size)
    in_cube = np.abs(points[:, None] - centroids).max(axis=2) <= radii[:, None]
    expected = np.packbits(in_cube, axis=1, bitorder="little").view("<u8")
    assert SliceIndex(centroids).within(points, radii).tolist() == expected.tolist()


def test_search_prunes_most_distance_computations(monkeypatch):
    candidate_counts = []
    original_measure = SliceIndex._measure

    def measure_spy(index, points, point_indices, masks, *results):
        candidate_counts.append(int(np.bitwise_count(masks).sum()))
        original_measure(index, points, point_indices, masks, *results)

    monkeypatch.setattr(SliceIndex, "_measure", measure_spy)
    points = np.random.default_rng(0).normal(0, 32, (2000, 4)).astype(np.int64)
    SliceIndex(points[:64]).nearest(points)
    assert sum(candidate_counts) < 5 * len(points)


def test_sample_vector_codes_match_brute_force(spark, sample_data):
    expected = brute_force(sample_rows(sample_data, "embeddings"))
    assert collect_sorted_rows(vector_codes(spark, sample_data)) == expected


@pytest.mark.parametrize("size", [0, 5, 150])
def test_handles_invalid_vectors_null_labels_and_duplicates(
    shuffling_spark, tmp_path, size
):
    rng = random.Random(size)
    rows = [(-9, None, 1), (-8, [], 1)]
    rows += [
        (-1 - n, [0.5] * 31 + [x], 1) for n, x in enumerate([None, math.nan, -math.inf])
    ]
    for vec_id in range(size):
        vector = [rng.gauss(0, 0.01) for _ in range(32)] if vec_id % 3 else [0.25] * 32
        rows.append((vec_id, vector, rng.choice([None, 1, 2])))
    input_table = table(rng.sample(rows, len(rows)))
    pq.write_table(input_table, tmp_path / "embeddings.parquet")
    assert collect_sorted_rows(
        vector_codes(shuffling_spark, str(tmp_path))
    ) == brute_force(input_table.to_pylist())


def test_encodes_and_decodes_with_edge_case_lengths_ids_and_columns(spark):
    rows = [(None, [9, 9]), (2, [4, -4]), (2, [0, 1]), (3, [0, 1]), (3, [0, 1])]
    rows += [(0, [1, 2, 3]), (1, [1] * 100_000), (4, None)]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(table(rows)), "code", "_coded", "cell"
    )
    codebooks = train_codebooks(vectors_df, parts=2, entries=2, rounds=1, scale=1)
    assert codebooks.entries.tolist() == [[[0], [6]], [[3], [-4]]]
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert "Exchange" not in physical_plan(encoded_df)
    assert collect_sorted_rows(
        encoded_df, "vec_id", "error", decode_vector("code", codebooks), "_coded"
    ) == [
        (None, 45, [6.5, 3.5], "kept"),
        (0, None, None, "kept"),
        (1, None, None, "kept"),
        (2, 4, [0.5, 3.5], "kept"),
        (2, 4, [6.5, -3.5], "kept"),
        *[(3, 4, [0.5, 3.5], "kept")] * 2,
        (4, None, None, "kept"),
    ]


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(OverflowError, match="lower"):
        train_codebooks(spark.createDataFrame(table([(1, [1e30])])), parts=1)


@pytest.mark.parametrize("count", [0, 9])
def test_restored_codebooks_encode_new_vectors_identically(spark, tmp_path, count):
    vectors_df = spark.range(20).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id)) AS embedding"
    )
    trained = train_codebooks(
        vectors_df.filter(f"vec_id < {count}"), parts=2, entries=4, scale=100
    )
    trained.as_table(spark).write.parquet(str(tmp_path / "codebooks"))
    stored_df = spark.read.parquet(str(tmp_path / "codebooks"))
    restored = Codebooks.from_table(stored_df)
    assert np.array_equal(restored.entries, trained.entries)
    assert collect_sorted_rows(
        encode_vectors(vectors_df, restored)
    ) == collect_sorted_rows(encode_vectors(vectors_df, trained))
    with pytest.raises(ValueError, match="exactly one row"):
        Codebooks.from_table(stored_df.union(stored_df))


def test_full_codebooks_round_trip_every_byte_value(spark):
    vectors_df = spark.range(256).selectExpr(
        "id AS vec_id", "array(id + 0.5d, 0.5d - id) embedding"
    )
    codebooks = train_codebooks(vectors_df, parts=2, entries=256, rounds=1, scale=1)
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert collect_sorted_rows(
        encoded_df, "code", "error", decode_vector("code", codebooks)
    ) == [(bytes([n, n]), 0, [n + 0.5, 0.5 - n]) for n in range(256)]
