"""Upsert-based loads for the operational tables, where later deliveries update existing rows."""

from fieldgrant.plans.upsert.benefits import (
    benefit_insert_if_absent,
    entity_upsert_load,
)
from fieldgrant.plans.upsert.entities import (
    organization_upsert,
    person_upsert,
    place_upsert,
)
from fieldgrant.plans.upsert.matching import benefit_key_lookup
from fieldgrant.plans.upsert.older_export import fertilizer_csv_to_operational

__all__ = [
    "entity_upsert_load",
    "fertilizer_csv_to_operational",
    "person_upsert",
    "place_upsert",
    "organization_upsert",
    "benefit_insert_if_absent",
    "benefit_key_lookup",
]
