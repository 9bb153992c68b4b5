"""Data quality jobs: staging table profiling, entity resolution, drift and crop imputation."""

from fieldgrant.plans.quality.crop_imputation import missing_crop_prediction
from fieldgrant.plans.quality.identity import identity_clusters
from fieldgrant.plans.quality.national_ids import (
    national_id_failure_profile,
    national_id_province_distribution,
)
from fieldgrant.plans.quality.run_metrics import run_over_run_metrics
from fieldgrant.plans.quality.staging import (
    coordinate_issue_profile,
    cross_feed_overlap,
    fertilizer_feed_profile,
    load_error_categories,
    pending_readiness,
    person_loss_funnel,
    staging_column_profile,
    staging_status,
    staging_value_distribution,
)

__all__ = [
    "staging_status",
    "pending_readiness",
    "load_error_categories",
    "national_id_failure_profile",
    "national_id_province_distribution",
    "coordinate_issue_profile",
    "person_loss_funnel",
    "staging_value_distribution",
    "staging_column_profile",
    "fertilizer_feed_profile",
    "cross_feed_overlap",
    "run_over_run_metrics",
    "identity_clusters",
    "missing_crop_prediction",
]
