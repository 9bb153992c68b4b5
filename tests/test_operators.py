"""Tests for the generic operators, using brute-force reference results and skewed data."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from fieldgrant.operators import joins
from fieldgrant.operators.components import connected_components
from fieldgrant.operators.dedupe import (
    first_non_null,
    deduplicate_by_key,
    flag_duplicates,
    last_non_null,
)
from fieldgrant.operators.joins import skew_join, skew_join_all, prefilter_by_keys
from fieldgrant.operators.keys import assign_ids, materialize_with_ids
from fieldgrant.operators.merge import MergePolicy, upsert
from fieldgrant.operators.ordering import (
    exact_percentiles,
    with_row_number,
    top_n_per_group,
)
from fieldgrant.operators.rules import validate
from fieldgrant.operators.sizing import fits_broadcast
from tests.tables import collect_sorted_rows


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_skewed_df(spark: SparkSession, num_rows: int = 12_000) -> DataFrame:
    """Build a DataFrame split evenly between hot key 7, null keys and unique keys."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(shuffling_spark, how):
    df = make_skewed_df(shuffling_spark, 900)
    lookup_df = make_df(
        shuffling_spark, key=[7, 7, 1, 4, None, -1], value=list("abcdef")
    )
    assert collect_sorted_rows(
        skew_join(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_skew_join_all_salts_each_join_key_independently(shuffling_spark):
    df = make_skewed_df(shuffling_spark, 900).withColumn("parity", col("id") % 2)
    names = make_df(shuffling_spark, key=[7, 1], name=["hot", "cold"])
    kinds = make_df(shuffling_spark, parity=[0], kind=["even"])
    expected = df.join(names, "key", "left").join(kinds, "parity", "left")
    assert collect_sorted_rows(
        skew_join_all(df, [(names, "key"), (kinds, "parity")])
    ) == collect_sorted_rows(expected)


def test_skew_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined = skew_join(
        make_skewed_df(session), session.range(12_000).toDF("key"), "key"
    )
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 12_000
    assert max(partition_sizes.values()) < 2 * 12_000 / 8


def test_large_table_is_prefiltered_only_for_small_batches(spark):
    table = spark.range(2_000_000)
    batch = make_df(spark, id=[3, 3, -1])
    assert fits_broadcast(batch) and not fits_broadcast(table)
    assert collect_sorted_rows(prefilter_by_keys(table, batch, "id")) == [(3,)]
    assert prefilter_by_keys(table, table, "id") is table
    joined = skew_join(batch, table.withColumn("found", lit(True)), "id")
    assert collect_sorted_rows(joined) == [(-1, None), (3, True), (3, True)]


def test_prefilter_is_skipped_above_broadcast_key_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    table = spark.range(2_000_000)
    assert prefilter_by_keys(table, make_df(spark, id=[1, 2, 3]), "id") is table


def test_materialize_assigns_unique_new_ids_to_selected_rows_only(spark):
    df = spark.range(10_000, numPartitions=7)
    result = materialize_with_ids(df, "new_id", col("id") % 2 == 0, after=50)
    aggregates = count("new_id"), count_distinct("new_id"), F.min("new_id")
    assert tuple(result.agg(*aggregates).first()) == (5_000, 5_000, 51)


def test_deduplicate_keeps_entire_first_row_including_nulls(spark):
    df = make_df(
        spark, id=[3, 1, 2, 4], key=["a", "a", None, None], value=["x", None, "y", "z"]
    )
    deduplicated = deduplicate_by_key(df.repartition(3), "key", size=count("*"))
    assert collect_sorted_rows(deduplicated) == [(None, 2, "y", 2), ("a", 1, None, 2)]


def test_first_and_last_non_null_skip_nulls(spark):
    df = make_df(spark, id=[4, 3, 2, 1], value=[None, "late", "early", None])
    assert tuple(df.agg(first_non_null("value"), last_non_null("value")).first()) == (
        "early",
        "late",
    )


def test_flag_duplicates_ignores_null_keys(spark):
    df = make_df(spark, id=[5, 2, 9, 1, 3], key=["a", "a", "b", None, None])
    assert collect_sorted_rows(
        flag_duplicates(df, "key", "again").filter("again"), "id"
    ) == [(5,)]


def test_assigned_ids_are_unique_new_and_independent_of_partitioning(spark):
    df = spark.range(100_000).toDF("key")
    first_df, second_df = (
        assign_ids(df.repartition(n), "id", "key", after=1_000) for n in (2, 7)
    )
    distinct_count, min_id = first_df.agg(count_distinct("id"), F.min("id")).first()
    assert distinct_count == 100_000 and min_id > 1_000
    assert first_df.exceptAll(second_df).isEmpty()


def test_assign_ids_preserves_existing_ids(spark):
    df = make_df(spark, key=list("abc"), id=[9, None, -1])
    (_, a), (_, b), (_, c) = collect_sorted_rows(assign_ids(df, "id", "key", after=9))
    assert (a, c) == (9, -1) and b > 9


def test_row_numbers_are_consecutive_across_blocks_and_signs(spark):
    rng = random.Random(3)
    sort_keys = {
        rng.randint(-(2**bits), 2**bits) for bits in (5, 23, 45, 62) for _ in range(200)
    }
    ordered = sorted(sort_keys | {-(2**63), 2**63 - 1})
    numbered = with_row_number(make_df(spark, at=ordered[::-1]), "at", "number")
    assert collect_sorted_rows(numbered, "number", "at") == list(
        enumerate(ordered, start=1)
    )


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(4)
    cents = {
        "wide": [rng.randint(-(10**12) + 1, 10**12 - 1) for _ in range(301)],
        "repeats": [rng.choice([0, 0, 0, 5, 70]) for _ in range(200)],
        "single": [42],
    }
    groups = [group for group, values in cents.items() for _ in values] + [
        "empty",
        "single",
    ]
    amounts = [
        Decimal(value) / 100 for values in cents.values() for value in values
    ] + [None, None]
    df = make_df(spark, group=groups, amount=pa.array(amounts, pa.decimal128(12, 2)))
    percentiles = [0, 10, 50, 99, 100]
    actual = {
        group: values
        for group, *values in exact_percentiles(
            df, "amount", percentiles, ["group"]
        ).collect()
    }
    assert actual == {
        group: pytest.approx(list(np.percentile(values, percentiles) / 100), rel=1e-12)
        for group, values in cents.items()
    }


def test_top_n_per_group(spark):
    df = make_df(spark, group=list("aaab"), value=[1, 3, 2, 0])
    per_group = top_n_per_group(df, 2, [desc("value")], ["group"])
    assert collect_sorted_rows(per_group) == [("a", 2, 2), ("a", 3, 1), ("b", 0, 1)]
    assert collect_sorted_rows(top_n_per_group(df, 1, ["value"])) == [("b", 0, 1)]


@pytest.mark.parametrize(
    ("policy", "merged"),
    [
        (MergePolicy.OVERWRITE, ["new", None, "new"]),
        (MergePolicy.UPDATE, ["new", "old", "new"]),
        (MergePolicy.FILL, ["old", "old", "new"]),
        (MergePolicy.KEEP, ["old", "old", None]),
    ],
)
def test_upsert_policies(spark, policy, merged):
    target_df = make_df(spark, key=[1, 2, 3, 4], value=["old", "old", None, "old"])
    source_df = make_df(spark, key=[1, 2, 3, 5], value=["new", None, "new", "new"])
    assert collect_sorted_rows(
        upsert(target_df, source_df, "key", {"value": policy})
    ) == [
        *((key, value, "updated") for key, value in enumerate(merged, start=1)),
        (4, "old", "unchanged"),
        (5, "new", "inserted"),
    ]


def test_validate_lists_errors_in_rule_order_and_ignores_nulls(spark):
    rules = {"BIG": col("n") > 5, "ODD": col("n") % 2 == 1}
    validated = validate(make_df(spark, n=[None, 2, 7]), rules)
    assert collect_sorted_rows(validated) == [
        (None, [], True),
        (2, [], True),
        (7, ["BIG", "ODD"], False),
    ]


def test_connected_components_on_chain_star_and_random_graphs(shuffling_spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1_500, leaf) for leaf in range(1_000, 2_000)),
    ]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(250)
    ]

    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    edges_df = make_df(
        shuffling_spark, a=[a for a, _ in edges], b=[b for _, b in edges]
    )
    expected = sorted((node, root) for node, root in labels.items() if node != root)
    assert (
        collect_sorted_rows(connected_components(edges_df), "node", "component")
        == expected
    )
