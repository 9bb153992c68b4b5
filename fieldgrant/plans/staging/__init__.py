"""Load feed records into the typed staging tables."""

from fieldgrant.plans.staging.checks import (
    approx_feed_column_profile,
    hectare_reconciliation,
)
from fieldgrant.plans.staging.load import (
    fertilizer_csv_to_staging,
    fertilizer_sheet_to_staging,
    load_all_staging,
    mechanization_sheet_to_staging,
    plant_sheet_to_staging,
    seed_csv_to_staging,
    seed_sheet_to_staging,
)

__all__ = [
    "load_all_staging",
    "seed_sheet_to_staging",
    "fertilizer_sheet_to_staging",
    "plant_sheet_to_staging",
    "mechanization_sheet_to_staging",
    "seed_csv_to_staging",
    "fertilizer_csv_to_staging",
    "hectare_reconciliation",
    "approx_feed_column_profile",
]
