"""Split a backlog into ascending id ranges so it can be published in batches."""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from fieldgrant.workspace import materialize

# Default number of rows that a load publishes per batch.
ROWS_PER_BATCH = 100_000_000

# With up to this many ranges, each one rescans the input. With more, the input is sorted first.
MAX_RESCANS = 4

# Id histogram resolution: approximate bins per range, and the minimum total number of bins.
BINS_PER_RANGE = 64
MIN_BINS = 2048


class _Span(NamedTuple):
    first_id: int
    last_id: int
    size: int


@dataclass(frozen=True)
class IdRange:
    """An inclusive id range within a backlog."""

    backlog: DataFrame
    key: str
    first_id: int
    last_id: int
    size: int
    remaining: int
    """Total row count of all subsequent ranges."""

    @property
    def rows(self) -> DataFrame:
        """The backlog rows in this range."""
        return self.backlog.filter(col(self.key).between(self.first_id, self.last_id))


def compute_id_ranges(
    rows: DataFrame,
    max_rows: int = ROWS_PER_BATCH,
    min_ranges: int = 1,
    key: str = "id",
) -> list[IdRange]:
    """Split rows into ranges at exact id quantiles. Empty input produces no ranges.

    Boundaries are computed from histograms, so the ids are not shuffled. If there are many ranges,
    the rows are materialized once, sorted by id. Parquet statistics then let each range skip
    unrelated files, so reading all ranges costs a single pass regardless of the original layout.

    Args:
        rows: The backlog to split.
        max_rows: Row count of every range except the last. Rows with the same id stay in the same
            range, even if it then exceeds this limit.
        min_ranges: Approximate minimum number of ranges, even for a small backlog.
        key: A non-null bigint column. Its values may have gaps.
    """
    if max_rows < 1:
        raise ValueError("a range must be allowed at least one row")
    count, min_id, max_id = rows.agg(F.count(key), F.min(key), F.max(key)).first()
    size = min(max_rows, math.ceil(count / min_ranges))
    if count <= size:
        return [IdRange(rows, key, min_id, max_id, count, 0)] if count else []

    spans = _find_quantile_spans(
        rows.select(key).toDF("id"), _Span(min_id, max_id, count), size
    )
    if len(spans) > MAX_RESCANS:
        rows = materialize(rows.orderBy(key))
    ranges, remaining = [], count
    for first_id, last_id, span_size in spans:
        remaining -= span_size
        ranges.append(IdRange(rows, key, first_id, last_id, span_size, remaining))
    return ranges


def _find_quantile_spans(ids: DataFrame, full_span: _Span, size: int) -> list[_Span]:
    """Group ids into spans by floor(number of preceding rows / `size`).

    Each pass builds an id histogram, and the next refines only the bins that cross a boundary.
    Uniformly distributed ids usually take two passes. Any further passes read a materialized copy
    of the remaining ids.
    """
    num_bins = max(BINS_PER_RANGE * (full_span.size // size), MIN_BINS)
    spans, spans_to_split = [], [full_span]
    while spans_to_split:
        max_width = max(span.last_id - span.first_id for span in spans_to_split)
        shift = (max_width * len(spans_to_split) // num_bins).bit_length()
        if spans and shift:
            ids = materialize(ids)
        bin_id = shiftright("id", shift)
        histogram = (
            ids.groupBy(bin_id).agg(F.min("id"), F.max("id"), F.count("*")).collect()
        )
        spans = sorted(
            {*spans}
            .difference(spans_to_split)
            .union(_Span(*row[1:]) for row in histogram)
        )
        offsets = accumulate((span.size for span in spans[:-1]), initial=0)
        spans_with_offsets = list(zip(spans, offsets, strict=True))
        spans_to_split = [
            span
            for span, offset in spans_with_offsets
            if span.first_id < span.last_id and offset % size + span.size > size
        ]
        ids = ids.filter(
            bin_id.isin([span.first_id >> shift for span in spans_to_split])
        )

    merged: dict[int, _Span] = {}
    for span, offset in spans_with_offsets:
        current = merged.get(offset // size, span._replace(size=0))
        merged[offset // size] = _Span(
            current.first_id, span.last_id, current.size + span.size
        )
    return list(merged.values())
