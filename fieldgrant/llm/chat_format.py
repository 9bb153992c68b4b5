"""Format reply trees and conversation turns as training text using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    nullifzero,
    octet_length,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from fieldgrant.llm.chat_template import ChatTemplate
from fieldgrant.llm.expressions import let, null_to_empty
from fieldgrant.llm.reply_trees import MESSAGE_KEY, select_best_branches, tree_key
from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.ordering import with_running_total
from fieldgrant.operators.reshape import alias_columns, union_all
from fieldgrant.workspace import materialize, materialize_and_clean_up

# A tree within both limits is aggregated into one row, which shuffles its texts once. A larger tree
# is partitioned by message, and only its selected paths are aggregated, each separately.
MAX_GATHERED_MESSAGES = 1000
MAX_GATHERED_BYTES = 32 << 20

PATH_KEY = ["tree", "branch", "score", "part"]

# Sentinel slot that sorts rows with a null turn last.
MAX_SLOT = (1 << 63) - 1


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate | None = None,
    max_turns: int | None = None,
    train_once: bool = False,
) -> DataFrame:
    """Format the best root-to-leaf paths of every reply tree, each as one conversation.

    See `reply_trees.select_best_branches` for path ranking and the handling of ties, missing ids,
    orphans and cycles. A null role or text is treated as empty. Rows with the same id are
    deduplicated to the first role and text in sort order. Empty input yields no rows. Trees may be
    of any size, but each output row needs a few times its own size in memory in a single task.

    Args:
        messages: DataFrame with `conv_id`, `message_id`, `parent_id`, `score`, `role` and `text`;
            other columns are ignored.
        branches: Maximum number of conversations per tree.
        template: The chat template to render with.
        max_turns: Split longer paths into consecutive parts of this many turns, each formatted as a
            conversation. No turns are dropped, and oversized trees are aggregated per part.
        train_once: Include a message shared by several branches in the loss mask of only the best
            one. Otherwise replies near the root contribute to the loss once per branch.

    Returns:
        `conv_id`, `branch` (1-based), `score`, `n_turns`, the `text` and `loss_spans` from
        `ChatTemplate.render`, and `part` (0-based).
    """
    projected = messages.select(
        "conv_id", "message_id", "parent_id", "score", "role", "text"
    )
    keyed = projected.select(tree_key(), "*")
    oversized = _find_oversized_trees(keyed)
    steps = _select_path_steps(keyed, branches, max_turns)
    if train_once:
        # Each window partition has only one row per branch.
        best_branch = F.min("branch").over(Window.partitionBy(*MESSAGE_KEY))
        steps = materialize(steps.withColumn("is_context", col("branch") > best_branch))
    return _render_paths(
        _split_by_tree_size(keyed, oversized),
        _split_by_tree_size(steps, oversized),
        template,
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, max_turns: int | None = None
) -> DataFrame:
    """Like `format_reply_trees`, for rows of `conv_id`, an integer `turn`, `role` and `text`.

    Each row replies to the previous one, so all rows are formatted, including duplicates. Rows are
    ordered by turn, role and text, nulls last. Rows with a null `conv_id` form one conversation.
    In an oversized conversation, only rows with the same turn are sorted together in one task.
    """
    keyed = turns.select(tree_key(), "conv_id", "turn", "role", "text")
    oversized = _find_oversized_trees(keyed)
    small_df, *large_dfs = _split_by_tree_size(keyed, oversized)
    splits = [(small_df.withColumn("preceding", lit(0)), ["tree"])]
    splits += [(_with_turn_offsets(df), ["tree", "slot"]) for df in large_dfs]
    # The order of tied turns does not affect the links, so compute them without shuffling any text.
    links = union_all(_link_turns(*split, order=["turn"]) for split in splits)
    messages = [_link_turns(*split, order=["turn", "role", "text"]) for split in splits]
    return _render_paths(
        messages,
        _split_by_tree_size(_select_path_steps(links, 1, max_turns), oversized),
        template,
    )


def _find_oversized_trees(messages: DataFrame) -> DataFrame | None:
    """Return the keys of trees that exceed the message or byte limit, or None if there are none."""
    exceeds_byte_limit = F.sum(octet_length("text")) > MAX_GATHERED_BYTES
    is_oversized = ((count("*") > MAX_GATHERED_MESSAGES) | exceeds_byte_limit).alias(
        "is_crowded"
    )
    trees = messages.groupBy("tree").agg(is_oversized)
    oversized = materialize(trees.filter("is_crowded").select("tree"))
    return None if oversized.isEmpty() else oversized


def _split_by_tree_size(
    rows: DataFrame, oversized: DataFrame | None
) -> list[DataFrame]:
    """Split rows into one DataFrame for small trees and, if any exist, one for oversized trees."""
    if oversized is None:
        return [rows]
    salt_column = "message_id" if "message_id" in rows.columns else "turn"
    return [
        skew_join(rows, oversized, "tree", how, salt_column)
        for how in ("left_anti", "left_semi")
    ]


def _with_turn_offsets(turns: DataFrame) -> DataFrame:
    """Add `slot`, the turn's sort key, and `preceding`, the conversation's row count before it."""
    slotted = turns.withColumn(
        "slot", coalesce(col("turn").cast("long"), lit(MAX_SLOT))
    )
    offsets = with_running_total(
        slotted.groupBy("tree", "slot").count(), "slot", "count", ["tree"]
    )
    return slotted.join(
        materialize(offsets.select("tree", "slot", "preceding")), ["tree", "slot"]
    )


def _link_turns(turns: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(*map(asc_nulls_last, order))
    message_id = (col("preceding") + row_number().over(window)).alias("message_id")
    numbered = turns.select("tree", "conv_id", "role", "text", message_id)
    parent_id = nullifzero(col("message_id") - 1)
    return numbered.withColumns({"parent_id": parent_id, "score": lit(0.0)})


def _select_path_steps(
    links: DataFrame, branches: int, max_turns: int | None
) -> DataFrame:
    """Return the messages on the selected paths, each with its `tree` key and `part` index."""
    if max_turns is not None and max_turns < 1:
        raise ValueError("a part must be allowed at least one turn")
    steps = materialize_and_clean_up(
        links.sparkSession, lambda: select_best_branches(links, branches)
    )
    part = call_function("div", "position", lit(max_turns)) if max_turns else lit(0)
    return steps.select(
        tree_key(), "*", *alias_columns(part=part.cast("long"), is_context=lit(False))
    )


def _render_paths(
    messages: list[DataFrame], steps: list[DataFrame], template: ChatTemplate | None
) -> DataFrame:
    """Render the paths from their messages and steps, as split by `_split_by_tree_size`."""
    turn = struct(
        *alias_columns(role=null_to_empty("role"), text=null_to_empty("text"))
    ).alias("turn")
    collectors = (_gathered_by_tree, _collect_turns_by_path)[: len(messages)]
    paths = union_all(
        collect_turns(messages_df.select(*MESSAGE_KEY, turn), steps_df)
        for collect_turns, messages_df, steps_df in zip(
            collectors, messages, steps, strict=True
        )
    )
    rendered = (template or ChatTemplate()).render(col("turns"), col("context_turns"))
    rendered_columns = inline(array(rendered))
    n_turns = size("turns").cast("long").alias("n_turns")
    return paths.select(
        "tree.conv_id", "branch", "score", n_turns, rendered_columns, "part"
    )


def _count_context_turns() -> Column:
    """Count turns shared with higher-ranked paths. They always form a prefix, so a count suffices."""
    return count_if("is_context").alias("context_turns")


def _gathered_by_tree(texts: DataFrame, steps: DataFrame) -> DataFrame:
    """Build each path's `turns`, grouping texts by tree so the join does not shuffle them again."""
    messages = sort_array(collect_list(struct("message_id", "turn"))).alias("said")
    message_ids = sort_array(collect_list(struct("position", "message_id")))[
        "message_id"
    ]
    trees = texts.groupBy("tree").agg(messages)
    paths = steps.groupBy(*PATH_KEY).agg(
        message_ids.alias("path"), _count_context_turns()
    )
    turns = let(
        col("said.message_id"),
        lambda ids: transform(
            "path", lambda msg_id: get("said", array_position(ids, msg_id) - 1)
        ),
    )
    return trees.join(paths, "tree").select(
        *PATH_KEY, "context_turns", turns["turn"].alias("turns")
    )


def _collect_turns_by_path(texts: DataFrame, steps: DataFrame) -> DataFrame:
    """Build each path's `turns` without aggregating an entire tree in one task."""
    deduplicated = texts.groupBy(*MESSAGE_KEY).agg(F.min("turn").alias("turn"))
    turns = sort_array(collect_list(struct("position", "turn")))["turn"]
    joined = skew_join(steps, deduplicated, MESSAGE_KEY, "inner", spread_by="branch")
    return joined.groupBy(*PATH_KEY).agg(turns.alias("turns"), _count_context_turns())
