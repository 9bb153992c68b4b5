"""Reports on programs, recipients, territory and deliveries."""

from fieldgrant.plans.reports.deliveries import (
    delivery_size_value,
    mechanization_by_crop,
    plant_deliveries_by_canton,
)
from fieldgrant.plans.reports.estimates import (
    approx_amount_percentiles,
    approx_recipient_reach,
)
from fieldgrant.plans.reports.programs import (
    crop_share_by_program,
    monthly_trend,
    program_amount_statistics,
    program_area_statistics,
    program_totals,
    seed_fertilizer_comparison,
    yearly_growth,
)
from fieldgrant.plans.reports.recipients import (
    dual_program_recipients,
    gender_distribution,
    recipient_program_totals,
    top_recipients,
)
from fieldgrant.plans.reports.territory import (
    canton_distribution,
    canton_program_totals,
    organization_distribution,
    province_distribution,
)

__all__ = [
    "program_totals",
    "crop_share_by_program",
    "program_amount_statistics",
    "program_area_statistics",
    "seed_fertilizer_comparison",
    "monthly_trend",
    "yearly_growth",
    "approx_recipient_reach",
    "approx_amount_percentiles",
    "recipient_program_totals",
    "top_recipients",
    "dual_program_recipients",
    "gender_distribution",
    "province_distribution",
    "canton_distribution",
    "canton_program_totals",
    "organization_distribution",
    "delivery_size_value",
    "mechanization_by_crop",
    "plant_deliveries_by_canton",
]
