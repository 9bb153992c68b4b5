"""Load staging data into the operational grant, recipient, address and membership tables."""

from fieldgrant.plans.operational.backlog import backlog_batch_load
from fieldgrant.plans.operational.jobs import (
    fertilizer_staging_to_operational,
    full_etl_run,
    mechanization_staging_to_operational,
    plant_staging_to_operational,
    seed_staging_to_operational,
)
from fieldgrant.plans.operational.maintenance import (
    program_tag_relabel,
    repeated_grant_audit,
    stored_coordinate_migration,
    system_integrity_check,
)
from fieldgrant.plans.operational.registers import (
    address_register_merge,
    association_membership_merge,
    recipient_register_merge,
)

__all__ = [
    "full_etl_run",
    "seed_staging_to_operational",
    "fertilizer_staging_to_operational",
    "plant_staging_to_operational",
    "mechanization_staging_to_operational",
    "backlog_batch_load",
    "recipient_register_merge",
    "address_register_merge",
    "association_membership_merge",
    "stored_coordinate_migration",
    "program_tag_relabel",
    "system_integrity_check",
    "repeated_grant_audit",
]
