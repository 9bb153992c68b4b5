"""Select conversations from reply trees using only built-in Spark functions.

Each message references its parent. Ancestors are resolved by pointer doubling, so a path of n
messages takes log2(n) self-joins. Only ids and scores are joined, and paths are never stored as
arrays, so the cost scales with the message count rather than with count times depth.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullif,
    struct,
    zeroifnull,
)

from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.workspace import materialize

MESSAGE_KEY = ["tree", "message_id"]


def tree_key() -> Column:
    """Wrap `conv_id` in a struct named `tree` for use as a null-safe join key."""
    return struct(col("conv_id").alias("conv_id")).alias("tree")


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the top-ranked root-to-leaf paths of each tree, with one row per path and message.

    Paths are ranked by mean message score (descending), length (descending) and leaf id. Null and
    NaN scores are treated as 0. A message whose parent is null, missing or itself is a root, and a
    tree may have several roots. Messages with a null id, or whose ancestors form a cycle, are
    excluded. Duplicate message ids are resolved by keeping the lowest parent id and score. Rows
    with a null `conv_id` form a single tree. Empty input returns no rows.

    Args:
        messages: `conv_id`, `message_id`, `parent_id` and `score`; other columns are ignored.
        branches: Maximum number of paths to keep per tree.

    Returns:
        `conv_id`, the path's 1-based rank as `branch`, its `score`, and each message's `position`
        (0 for the root) and `message_id`.
    """
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))
    edge = struct(*alias_columns(above=nullif("parent_id", "message_id"), score=score))
    edges = (
        messages.filter(isnotnull("message_id"))
        .select(tree_key(), "message_id", edge.alias("link"))
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("link").alias("link"))
        .select(*MESSAGE_KEY, "link.*", lit(1).cast("long").alias("length"))
    )
    paths, ancestor_tables = _traverse_to_roots(edges)
    parents = (
        ancestor_tables[0].select("tree", col("above").alias("message_id")).distinct()
    )
    leaves = paths.join(parents, MESSAGE_KEY, "left_anti")
    scored = leaves.withColumn("score", col("score") / col("length"))
    order = [desc("score"), desc("length"), "message_id"]
    top_leaves = top_n_per_group(scored, branches, order, ["tree"], "branch")
    nodes = top_leaves.select(
        *MESSAGE_KEY, "branch", "score", (col("length") - 1).alias("position")
    )
    for level in reversed(range(len(ancestor_tables) - 1)):
        nodes = _with_ancestors(materialize(nodes), ancestor_tables[level], 1 << level)
    return nodes.select("tree.conv_id", "branch", "score", "position", "message_id")


def _traverse_to_roots(segments: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Traverse from each message to its root by pointer doubling.

    A path segment starts at a message and extends up to, but not including, the ancestor `above`.
    It has a `length` and a total `score`. Each iteration joins every incomplete segment to the one
    starting at that ancestor. If an iteration completes no segments, only cycles remain.

    Returns:
        The segments that reach a root, and a list of ancestor tables in which table k holds the
        incomplete segments of length 2^k.
    """
    completed = []
    ancestor_tables = []
    prev_open_count = None
    while True:
        observation = Observation()
        segments = materialize(
            segments.observe(observation, count("above").alias("open"))
        )
        completed.append(segments.filter(isnull("above")))
        ancestor_tables.append(segments.filter(isnotnull("above")))
        if observation.get["open"] in (0, prev_open_count):
            return union_all(completed), ancestor_tables
        prev_open_count = observation.get["open"]
        upper_segments = union_all([*completed, ancestor_tables[-1]]).select(
            "tree",
            *alias_columns(
                above=col("message_id"), upper=struct("above", "score", "length")
            ),
        )
        segments = skew_join(
            ancestor_tables[-1],
            upper_segments,
            ["tree", "above"],
            spread_by="message_id",
        ).select(
            *MESSAGE_KEY,
            "upper.above",
            (col("score") + zeroifnull("upper.score")).alias("score"),
            (col("length") + zeroifnull("upper.length")).alias("length"),
        )


def _with_ancestors(
    nodes: DataFrame, ancestor_table: DataFrame, distance: int
) -> DataFrame:
    """Add a row for the ancestor `distance` levels above each path message, if there is one."""
    current = struct("message_id", "position")
    ancestor = struct(
        *alias_columns(message_id=col("above"), position=col("position") - distance)
    )
    joined = skew_join(
        nodes,
        ancestor_table.select(*MESSAGE_KEY, "above"),
        MESSAGE_KEY,
        spread_by="branch",
    )
    exploded = joined.select(
        "tree", "branch", "score", inline(array(current, ancestor))
    )
    return exploded.filter(col("position") >= 0)
