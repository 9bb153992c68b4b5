"""Helpers for table-driven tests with manually calculated expected values."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tests.tables import collect_sorted_rows


@dataclass(frozen=True)
class Case:
    """Test case with a job, its input tables and the expected sorted rows for selected columns."""

    job: Callable[..., DataFrame]
    tables: Mapping[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"

    def __str__(self) -> str:
        return self.job.__name__

    def result(self, spark: SparkSession, data_dir: str) -> list[tuple]:
        """Return the job's filtered, sorted rows, rounded to four decimals to match literals."""
        result_df = self.job(spark, data_dir).filter(self.where)
        return _plain(collect_sorted_rows(result_df, *self.columns.split()))


def _plain(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return (list if isinstance(value, list) else tuple)(map(_plain, value))
    return round(float(value), 4) if isinstance(value, (Decimal, float)) else value


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
