"""Build the star schema's dimensions, facts and summaries from the operational tables."""

from fieldgrant.plans.star.dimensions import (
    crop_dimension_load,
    date_dimension,
    organization_dimension,
    person_dimension,
    place_dimension,
)
from fieldgrant.plans.star.jobs import (
    fertilizer_star_incremental_load,
    seed_star_load,
    star_reject_retry,
)
from fieldgrant.plans.star.person_summary import person_summary_table
from fieldgrant.plans.star.refresh import staging_to_star_refresh
from fieldgrant.plans.star.restatement import star_restatement
from fieldgrant.plans.star.seed_export import seed_csv_to_star
from fieldgrant.plans.star.summaries import (
    crop_category_totals,
    recipient_band_distribution,
    star_crop_year_report,
    star_kpis,
)

__all__ = [
    "staging_to_star_refresh",
    "seed_star_load",
    "fertilizer_star_incremental_load",
    "star_reject_retry",
    "star_restatement",
    "seed_csv_to_star",
    "date_dimension",
    "place_dimension",
    "organization_dimension",
    "person_dimension",
    "crop_dimension_load",
    "person_summary_table",
    "crop_category_totals",
    "star_kpis",
    "star_crop_year_report",
    "recipient_band_distribution",
]
