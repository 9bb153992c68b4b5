"""Clean, validate, enrich and normalize staged rows."""

from fieldgrant.plans.transform.cleaning import (
    cleaning_statistics,
    coordinate_repair,
    fertilizer_cleaning,
    seed_cleaning,
    seed_standardization,
)
from fieldgrant.plans.transform.enrichment import crop_enrichment
from fieldgrant.plans.transform.entities import person_extraction, place_extraction
from fieldgrant.plans.transform.jobs import fertilizer_transform_job, seed_transform_job
from fieldgrant.plans.transform.validation import (
    flexible_validation,
    strict_validation,
    validation_error_report,
    validation_recovery,
)

__all__ = [
    "seed_transform_job",
    "fertilizer_transform_job",
    "seed_cleaning",
    "seed_standardization",
    "fertilizer_cleaning",
    "coordinate_repair",
    "cleaning_statistics",
    "strict_validation",
    "flexible_validation",
    "validation_error_report",
    "validation_recovery",
    "crop_enrichment",
    "person_extraction",
    "place_extraction",
]
