"""Registry of all jobs by name, grouped as in the README."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldgrant import streaming
from fieldgrant.plans import (
    indicators,
    operational,
    quality,
    reports,
    staging,
    star,
    transform,
    upsert,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    staging,
    operational,
    transform,
    upsert,
    star,
    quality,
    reports,
    indicators,
    streaming,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
