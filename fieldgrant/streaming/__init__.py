"""Structured Streaming versions of the batch loads, and incrementally maintained views."""

from fieldgrant.streaming.loads import (
    stream_fact_append,
    stream_operational_load,
    stream_staging_ingest,
    stream_star_refresh,
)
from fieldgrant.streaming.views import stream_monthly_totals, stream_recipient_register

__all__ = [
    "stream_staging_ingest",
    "stream_operational_load",
    "stream_fact_append",
    "stream_star_refresh",
    "stream_recipient_register",
    "stream_monthly_totals",
]
