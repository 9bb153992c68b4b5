"""Tests for looking up a small batch of names in a large registry. All data is synthetic."""

import pytest
from pyspark.sql.functions import coalesce, col, lit

from fieldgrant.operators.joins import matching
from fieldgrant.plans.upsert import names
from fieldgrant.plans.upsert.batches import with_person_key
from fieldgrant.plans.upsert.entities import upsert_persons
from fieldgrant.sources import warehouse as warehouse_module
from fieldgrant.sources.schemas import schema_of
from fieldgrant.sources.warehouse import Warehouse, conform_to_schema
from tests.tables import collect_sorted_rows
from tests.test_keyed_tables import count_scanned_rows

SIZE = 50_000


@pytest.fixture
def register(spark, warehouse_dir, monkeypatch) -> Warehouse:
    """A registry too large to broadcast. Person 7 has national id `ID7` and name ` person 7`."""
    monkeypatch.setattr(warehouse_module, "LOOKUP_GROUP_ROWS", 250)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    exprs = ("'ID' || id AS cedula", "' person ' || id AS nombres_completos")
    people = session.range(1, SIZE + 1).selectExpr("id", *exprs)
    warehouse = Warehouse(session, warehouse_dir)
    with warehouse.update() as txn:
        txn.replace(
            names.REGISTRY_TABLE,
            conform_to_schema(people, schema_of(names.REGISTRY_TABLE)),
        )
    return warehouse


def upsert_people(
    warehouse: Warehouse, *people: tuple[str | None, str]
) -> dict[str, int]:
    """Upsert (national id, name) pairs and return recipient ids by national id, or name if null."""
    rows = [(row_id, *person) for row_id, person in enumerate(people)]
    df = warehouse.spark.createDataFrame(
        rows, "id long, cedula string, nombres_completos string"
    )
    batch = conform_to_schema(df.coalesce(1), schema_of(names.REGISTRY_TABLE))
    batch = with_person_key(batch.withColumn("program", lit("SEMILLAS")))
    with warehouse.step() as txn:
        _, matched = upsert_persons(txn, batch)
        natural_key = coalesce("cedula", "nombres_completos")
        return dict(
            collect_sorted_rows(
                batch.join(matched, "person"), natural_key, "beneficiario_id"
            )
        )


def test_index_reflects_renames_inserts_and_external_writes(register):
    first_ids = upsert_people(
        register, (None, "PERSON 7"), ("ID8", "RENAMED"), (None, "NEWCOMER")
    )
    assert first_ids == {"PERSON 7": 7, "ID8": 8, "NEWCOMER": first_ids["NEWCOMER"]}
    assert first_ids["NEWCOMER"] > SIZE
    assert register.read(names.NAME_INDEX_TABLE).count() == SIZE + 2

    with register.update() as txn:
        values_sql = (
            "VALUES (-1L, 'Appended '), (-2L, 'Person 9') AS t (id, nombres_completos)"
        )
        txn.append(names.REGISTRY_TABLE, register.spark.sql(values_sql))
    expected = {
        "RENAMED": 8,
        "NEWCOMER": first_ids["NEWCOMER"],
        "APPENDED": -1,
        "PERSON 9": -2,
    }
    second_ids = upsert_people(
        register, *((None, name) for name in [*expected, "PERSON 8"])
    )
    assert second_ids.pop("PERSON 8") > first_ids["NEWCOMER"]
    assert second_ids == expected
    assert register.read(names.NAME_INDEX_TABLE).count() == SIZE + 5

    version = register.version
    assert upsert_people(register, (None, "RENAMED")) == {"RENAMED": 8}
    assert register.version == version


def test_ten_name_lookup_scans_small_fraction_of_index(register):
    register.spark.conf.set("spark.sql.adaptive.enabled", "false")
    with register.update() as txn:
        sample = txn.read(names.REGISTRY_TABLE).filter(col("id") % (SIZE // 10) == 7)
        batch = txn.append("batch", sample.coalesce(1)).rows
        assert collect_sorted_rows(
            names.find_ids_by_name(txn, batch)
        ) == collect_sorted_rows(batch, "id")
    matched = matching(
        txn.read(names.NAME_INDEX_TABLE), names._entries(batch), "name_hash"
    )
    assert 10 <= count_scanned_rows(matched, names.NAME_INDEX_TABLE) <= 0.06 * SIZE
