"""Secondary index for looking up a few names in a large registry without a full table scan.

Names are matched after cleaning, but Parquet predicate pushdown only works on stored values. A
narrow index table therefore maps the hash of each cleaned name to its recipient id. The index is
append-only: a stale entry left by a name change only yields an extra match candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, xxhash64

from fieldgrant.functions.text import tidied
from fieldgrant.operators.joins import MAX_IN_LIST_KEYS, absent_from, matching
from fieldgrant.operators.sizing import fits_broadcast
from fieldgrant.sources.warehouse import Draft, Snapshot
from fieldgrant.workspace import materialize

REGISTRY_TABLE = "beneficiario"
NAME_INDEX_TABLE = "beneficiario_nombres"
NAME_COLUMN = "nombres_completos"


def should_use_index(snapshot: Snapshot, persons: DataFrame) -> bool:
    """Check whether the registry is too large to broadcast and `persons` small enough for pushdown."""
    is_large = not fits_broadcast(
        snapshot.read(REGISTRY_TABLE).select("id", NAME_COLUMN)
    )
    return is_large and 0 < persons.count() <= MAX_IN_LIST_KEYS


def find_ids_by_name(draft: Draft, persons: DataFrame) -> DataFrame:
    """Return the `id` of every recipient whose name is in `persons`, possibly with false positives.

    Registry folders written by any job since the last call are indexed first.
    """
    folders = draft.folders(REGISTRY_TABLE)
    if unindexed_folders := sorted(
        set(folders).difference(draft.note(NAME_INDEX_TABLE, []))
    ):
        write = draft.append if len(unindexed_folders) < len(folders) else draft.replace
        write(
            NAME_INDEX_TABLE,
            _entries(draft.read_folders(REGISTRY_TABLE, unindexed_folders)),
        )
        draft.set_note(NAME_INDEX_TABLE, folders)
    return materialize(
        matching(draft.read(NAME_INDEX_TABLE), _entries(persons), "name_hash").select(
            "id"
        )
    )


def index_merged_rows(draft: Draft, merged: DataFrame) -> None:
    """Index only the merged rows, not all rewritten data. The merge must follow `find_ids_by_name`."""
    new_entries = absent_from(
        _entries(merged), draft.read(NAME_INDEX_TABLE), ["name_hash", "id"]
    )
    draft.append(NAME_INDEX_TABLE, new_entries)
    draft.set_note(NAME_INDEX_TABLE, draft.folders(REGISTRY_TABLE))


def _entries(persons: DataFrame) -> DataFrame:
    cleaned_names = persons.select("id", tidied(NAME_COLUMN).alias(NAME_COLUMN)).filter(
        isnotnull(NAME_COLUMN)
    )
    return cleaned_names.select(xxhash64(NAME_COLUMN).alias("name_hash"), "id")
