"""Vector compression using product quantization with exact integer arithmetic.

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest
centroid in its codebook (Jégou et al. 2011). Vectors are never shuffled: each training iteration is
a single scan in which every task accumulates partial sums in an array the size of the codebooks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    desc,
    flatten,
    from_json,
    lit,
    sequence,
    size,
    substring,
    transform,
    when,
)

from fieldgrant.llm.corpus import unused_column_name
from fieldgrant.llm.slice_search import MAX_ENTRIES, SliceIndex
from fieldgrant.llm.workers import build_binary_array, prepare_workers

MAX_ERROR = (1 << 63) - 1

_PARTIAL_SUMS_SCHEMA = "cell long, total long, count long"


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantization codebooks used to encode and decode vectors."""

    entries: np.ndarray
    """Integer centroids, indexed by subvector, centroid and dimension."""
    scale: int
    """Quantization scale: a component x is quantized to floor(scale * x)."""

    @property
    def dimensions(self) -> int:
        """The vector dimension, or 0 if there were no training vectors."""
        return self.entries.shape[0] * self.entries.shape[2]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a one-row DataFrame. Store it with the codes, as decoding requires it."""
        row = self.entries.tolist(), self.scale
        return spark.createDataFrame(
            [row], "entries array<array<array<long>>>, scale long"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Codebooks":
        """Deserialize the output of `as_table`, to decode codes or encode new vectors consistently.

        Raises:
            ValueError: The DataFrame does not have exactly one row.
        """
        rows = df.take(2)
        if len(rows) != 1:
            raise ValueError("a table of codebooks must have exactly one row")
        entries = np.array(rows[0]["entries"], np.int64)
        shape = entries.shape if entries.size else (len(entries), 0, 0)
        return cls(entries.reshape(shape), rows[0]["scale"])

    @cached_property
    def _indexes(self) -> list[SliceIndex]:
        return list(map(SliceIndex, self.entries))

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Quantize and split vectors into an array indexed by subvector, vector and dimension.

        The vectors must be finite and match the codebooks' dimension.

        Raises:
            OverflowError: A component is large enough that a distance could overflow 64 bits.
        """
        parts, _, sub_dim = self.entries.shape
        quantized = _quantize(vectors.flatten().to_numpy(), self.scale, sub_dim)
        return quantized.reshape(len(vectors), parts, sub_dim).swapaxes(0, 1)

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest centroid ids and squared distances, indexed by subvector and vector."""
        matches = [
            index.nearest(part)
            for index, part in zip(self._indexes, points, strict=True)
        ]
        centroid_ids, distances = zip(*matches, strict=True)
        return np.array(centroid_ids), np.array(distances)


def _quantize(components: np.ndarray, scale: int, sub_dim: int) -> np.ndarray:
    scaled = np.floor(components.astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) > math.isqrt(MAX_ERROR // sub_dim) // 2:
        raise OverflowError(
            f"a component is too large for the scale {scale}; choose a lower one"
        )
    return scaled.astype(np.int64)


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks on all vectors using Lloyd's algorithm (k-means).

    Centroids are initialized from the vectors with the smallest ids, with null ids last and ties
    broken by embedding. Each iteration sets every centroid to the floored mean of its assigned
    subvectors. Centroids of empty clusters are unchanged. Duplicate rows count once per occurrence.

    Vectors are skipped if they are null, contain a null or non-finite component, or have a length
    not divisible by `parts`. Of the rest, only those with the most common length are used (the
    shortest on a tie). With fewer vectors than `entries`, the codebooks shrink and may be empty.

    Args:
        vectors: Input with `vec_id` and a numeric array `embedding`. Other columns are ignored.
        parts: Number of equal, contiguous subvectors, which is also the code length in bytes.
        entries: Number of centroids per codebook, at most 256.
        rounds: Number of training iterations, each a single pass over the vectors.
        scale: Number of quantization steps per unit.
    """
    if not (0 < entries <= MAX_ENTRIES and parts > 0):
        raise ValueError(f"there must be a part, and from 1 to {MAX_ENTRIES} entries")
    length = size("embedding")
    valid_df = vectors.select("vec_id", "embedding").filter(
        _is_finite() & (length % parts == 0)
    )
    length_counts = valid_df.groupBy(length.alias("length")).count()
    mode_row = length_counts.orderBy(desc("count"), "length").first()
    if mode_row is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)

    valid_df = valid_df.filter(length == mode_row["length"])
    sub_dim = mode_row["length"] // parts
    seeds = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").take(entries)
    centroids = _quantize(
        np.array([seed["embedding"] for seed in seeds]), scale, sub_dim
    )
    codebooks = Codebooks(
        centroids.reshape(len(seeds), parts, sub_dim).swapaxes(0, 1), scale
    )
    for _ in range(rounds):
        codebooks = _update_centroids(codebooks, valid_df.select("embedding"))
    return codebooks


def _is_finite() -> Column:
    """Return true if `embedding` is non-empty with only finite values, otherwise false or null."""
    # The NaN check also rejects null elements, as array_contains then returns null, not false.
    has_no_nan = ~array_contains(col("embedding").cast("array<double>"), math.nan)
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    return has_no_nan & (min_value > -math.inf) & (max_value < math.inf)


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration, collecting only one row per centroid component to the driver."""
    prepare_workers(vectors.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, *codebooks.entries.shape), np.int64)
        for batch in batches:
            points = codebooks.cut(batch["embedding"])
            for part, centroid_ids in enumerate(codebooks.assign(points)[0]):
                np.add.at(totals[part], centroid_ids, points[part])
                counts[part] += np.bincount(centroid_ids, minlength=counts.shape[1])[
                    :, None
                ]
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells, "total": totals.take(cells), "count": counts.take(cells)}
        )

    sums_df = (
        vectors.mapInArrow(compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .groupBy("cell")
        .agg(F.sum(col("total").cast("decimal(38,0)")), F.sum("count"))
    )
    centroids = codebooks.entries.flatten()
    for cell, total, count in sums_df.collect():
        centroids[cell] = int(total) // count
    return replace(codebooks, entries=centroids.reshape(codebooks.entries.shape))


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace the `code` and `error` columns, without a shuffle.

    `code` has one byte per subvector: the index of its nearest centroid (the lowest on a tie).
    `error` is the sum of the squared distances to those centroids. Both are null if `embedding` is
    null, contains a null or non-finite component, or does not match the codebooks' dimension. All
    rows are preserved, so duplicates get identical codes and empty input gives empty output.
    """
    prepare_workers(vectors.sparkSession)

    def encode(embeddings: pa.Array) -> pa.Array:
        is_null = embeddings.is_null().to_numpy(zero_copy_only=False)
        if is_null.all():
            return pa.nulls(
                len(embeddings), pa.struct({"code": pa.binary(), "error": pa.int64()})
            )
        centroid_ids, distances = codebooks.assign(
            codebooks.cut(embeddings.drop_null())
        )
        if distances.sum(axis=0, dtype=np.float64).max() >= MAX_ERROR:
            raise OverflowError("an error does not fit 64 bits; choose a lower scale")
        offsets = np.arange(0, centroid_ids.size + 1, len(centroid_ids))
        codes = build_binary_array(centroid_ids.T.astype(np.uint8).flatten(), offsets)
        encoded = pa.StructArray.from_arrays(
            [codes, distances.sum(axis=0)], ["code", "error"]
        )
        return encoded.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    is_valid = _is_finite() & (size("embedding") == codebooks.dimensions)
    encoded = arrow_udf(encode, "code binary, error long")(
        when(is_valid, col("embedding"))
    )
    temp_col = unused_column_name(vectors, "_coded")
    output_cols = {field: col(temp_col)[field] for field in ("code", "error")}
    return vectors.withColumn(temp_col, encoded).withColumns(output_cols).drop(temp_col)


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code, using the midpoint of each quantization step."""
    parts, num_centroids, sub_dim = codebooks.entries.shape
    # A JSON string adds a single literal to the plan, whereas a list would add thousands.
    midpoints_json = str(
        ((codebooks.entries.flatten() + 0.5) / codebooks.scale).tolist()
    )
    centroids = from_json(lit(midpoints_json), "array<double>")

    def get_centroid(part: Column) -> Column:
        centroid_id = conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int")
        return F.slice(
            centroids, (part * num_centroids + centroid_id) * sub_dim + 1, sub_dim
        )

    return flatten(transform(sequence(lit(0), lit(parts - 1)), get_centroid))
