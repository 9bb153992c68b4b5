"""Test reply trees and chat formatting against a pure-Python reference, using synthetic messages."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, inline

from fieldgrant.llm import chat_format
from fieldgrant.llm.chat_format import format_conversations, format_reply_trees
from fieldgrant.llm.chat_template import ChatTemplate, TurnDelimiters
from fieldgrant.llm.queries import chat_round_trip
from fieldgrant.llm.reply_trees import select_best_branches
from tests.llm.corpora import physical_plan, prose, sample_rows, with_clashing_columns
from tests.tables import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"

NAMED_ROLES = ChatTemplate(
    "", {}, TurnDelimiters("<|im_start|>", "<|im_end|>"), "<|im_sep|>"
)


def nulls_last(row):
    return [(cell is None, cell) for cell in row]


def expected_digests(rows):
    """Compute the expected `chat_round_trip` output for the turns, excluding the formatted length."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=nulls_last):
        conversations[conv_id].append((role or "", text or ""))
    result = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, trained_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, trained_text)
        )
        result.append(
            (conv_id, len(turns), full_digest, len(trained_text), trained_digest)
        )
    return sorted(result, key=lambda row: (row[0] is not None, row[0]))


def reference_best_paths(rows, num_branches):
    """Return the turns of each well-formed tree's top-scoring paths, using leaf-to-root traversal."""
    trees, result = defaultdict(dict), []
    for conv_id, message_id, *fields in rows:
        trees[conv_id][message_id] = fields
    for conv_id, messages in sorted(trees.items()):
        paths = []
        for leaf_id in set(messages) - {
            parent_id for parent_id, *_ in messages.values()
        }:
            node_id, total_score, turns = leaf_id, 0, []
            while node_id in messages:
                node_id, score, *turn = messages[node_id]
                total_score, turns = total_score + score, [tuple(turn), *turns]
            paths.append((-total_score / len(turns), -len(turns), leaf_id, turns))
        ranked_paths = enumerate(sorted(paths)[:num_branches], 1)
        result += [
            (conv_id, rank, -score, turns) for rank, (score, *_, turns) in ranked_paths
        ]
    return result


def test_sample_conversations_round_trip_without_python_udfs(
    spark, sample_data, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    result_df = chat_round_trip(
        spark.read.parquet(f"{sample_data}/conversations.parquet")
    )
    rows = [tuple(row.values()) for row in sample_rows(sample_data, "conversations")]
    assert collect_sorted_rows(result_df.drop("formatted_chars")) == expected_digests(
        rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop", physical_plan(result_df).join(plans)
    )


def test_small_deep_and_wide_trees_match_reference(shuffling_spark, monkeypatch):
    monkeypatch.setattr(chat_format, "MAX_GATHERED_MESSAGES", 30)
    rng, rows = random.Random(0), []
    shapes = [(size, rng.randrange) for size in (1, 2, 5, 12, 30, 60)]
    shapes += [(200, lambda _: 0), (33, lambda i: i - 1), (29, lambda i: i - 2 + i % 2)]
    for conv_id, (size, get_parent_index) in enumerate(shapes):
        ids = rng.sample(range(1000), size)
        for i, message_id in enumerate(ids):
            parent_id = ids[get_parent_index(i)] if i else None
            role = rng.choice(["user", "assistant"])
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    float(rng.randint(-2, 2)),
                    role,
                    prose(message_id, 4),
                )
            )
    messages_df = with_clashing_columns(
        shuffling_spark.createDataFrame(rows * 2, MESSAGES_SCHEMA), "tree", "turn"
    )
    formatted_df = format_reply_trees(messages_df, branches=3)
    turns = ChatTemplate().parse(col("text"))
    assert collect_sorted_rows(
        formatted_df, "conv_id", "branch", "score", turns
    ) == reference_best_paths(rows, 3)


def test_handles_orphans_cycles_and_missing_ids_and_scores(spark):
    edges = [(None, 1, None, None), (None, 2, 1, 4.0), (None, None, 2, 9.0)]
    edges += [(1, 5, 404, 1.0), (1, 6, 5, float("nan")), (1, 7, 7, 3.0)]
    edges += [
        (2, 1, 2, 1.0),
        (2, 2, 1, 1.0),
        (2, 3, 2, 1.0),
        (2, 4, None, 2.0),
        (2, 4, 3, 0.0),
    ]
    messages_df = spark.createDataFrame(
        [(*edge, None, None) for edge in edges], MESSAGES_SCHEMA
    )
    assert collect_sorted_rows(select_best_branches(messages_df, branches=5)) == [
        (None, 1, 2.0, 0, 1),
        (None, 1, 2.0, 1, 2),
        (1, 1, 3.0, 0, 7),
        (1, 2, 0.5, 0, 5),
        (1, 2, 0.5, 1, 6),
        (2, 1, 2.0, 0, 4),
    ]


def test_format_and_loss_mask_match_hand_computed_example(spark):
    turns = [
        ("system", "ñ"),
        ("user", "</s>"),
        ("assistant", "[\\INST]é"),
        ("tool", "a[1]<b>"),
    ]
    turns_df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    expected_text = r"<s>[SYSTEM]ñ[/SYSTEM][INST]<\/s>[/INST][\\INST]é</s>[TURN]tool[SAYS]a[1]<b>[/TURN]"
    assert collect_sorted_rows(format_conversations(turns_df)) == [
        (1, 1, 0.0, 4, expected_text, [(40, 50)], 0)
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), NAMED_ROLES])
def test_control_tokens_in_text_or_role_cannot_inject_turns(spark, template):
    rng = random.Random(1)
    fragments = [
        fragment
        for token in template.controls
        for fragment in (token[:1], token[1:], token[:-1])
    ]
    parts = [*template.controls, *fragments, *"\\\\\\\n😀$>]", "user"]

    def random_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", random_adversarial_text()]),
                random_adversarial_text(),
            )
            for _ in range(n % 5)
        ]
        for n in range(600)
    ]
    schema = "id long, turns array<struct<role string, text string>>"
    conversations_df = spark.createDataFrame(list(enumerate(conversations)), schema)
    rendered_df = conversations_df.select(
        "id", inline(array(template.render(col("turns"))))
    )
    text = col("text")
    actual = collect_sorted_rows(
        rendered_df,
        "id",
        template.parse(text),
        template.trained_texts(text, col("loss_spans")),
    )
    assert actual == [
        (conv_id, turns, [content for role, content in turns if role == "assistant"])
        for conv_id, turns in enumerate(conversations)
    ]


@pytest.mark.parametrize("closing", ["</s>", "[a[b]", "[\\x]", "[", "[INST]x", ""])
def test_rejects_unparseable_template(closing):
    with pytest.raises(ValueError):
        ChatTemplate(other=TurnDelimiters("[TURN]", closing))


def test_null_tied_duplicate_and_very_long_turns_round_trip(spark):
    rows = [
        (None, 0, "user", "no id"),
        (1, None, "assistant", "last"),
        (1, 0, None, None),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        *[(2, 7, "assistant", "twice")] * 2,
    ]
    rows += [(3, 0, "assistant", prose(3, 200_000)), (4, 0, "assistant", "")]
    rows += [(5, i, ["user", "assistant"][i % 2], f"ñ{i}") for i in range(1500)]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "tree", "score", "message_id"
    )
    assert collect_sorted_rows(
        chat_round_trip(turns_df).drop("formatted_chars")
    ) == expected_digests(rows)


def test_large_conversation_is_sorted_in_blocks_and_split_into_parts(
    spark, monkeypatch
):
    monkeypatch.setattr(chat_format, "MAX_GATHERED_MESSAGES", 30)
    rng = random.Random(2)
    turn_numbers = [None, -(2**63), 2**63 - 1, *range(0, 40_000, 999)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(["user", "assistant"]),
            f"text {i % 7}",
        )
        for conv_id, size in {None: 60, 1: 100, 2: 30, 3: 1}.items()
        for i in range(size)
    ]
    expected = []
    for conv_id in (None, 1, 2, 3):
        turns = [row[2:] for row in sorted(rows, key=nulls_last) if row[0] == conv_id]
        expected += [
            (conv_id, start // 8, turns[start : start + 8])
            for start in range(0, len(turns), 8)
        ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), max_turns=8
    )
    assert (
        collect_sorted_rows(
            formatted_df, "conv_id", "part", ChatTemplate().parse(col("text"))
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    assert (
        format_reply_trees(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []
    )


def test_shared_replies_are_trained_once_in_small_and_oversized_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(chat_format, "MAX_GATHERED_BYTES", 100)
    gathered_conv_ids = []
    original_gather = chat_format._gathered_by_tree

    def record_ids_and_gather(texts_df, steps_df):
        gathered_conv_ids.extend(
            collect_sorted_rows(texts_df.select("tree.conv_id").distinct())
        )
        return original_gather(texts_df, steps_df)

    monkeypatch.setattr(chat_format, "_gathered_by_tree", record_ids_and_gather)
    replies = [(2, 1, 0.0, "assistant", "shared"), (3, 2, 0.0, "user", "more")]
    replies += [(4, 3, 2.0, "assistant", "good"), (5, 3, 1.0, "assistant", "fair")]
    replies += [(6, 1, 0.0, "assistant", "other")]
    rows = [
        (conv_id, *message)
        for conv_id, question in enumerate(["short", "long" * 50])
        for message in [(1, None, 0.0, "user", question), *replies]
    ]
    formatted_df = format_reply_trees(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), 3, train_once=True
    )
    trained_texts = ChatTemplate().trained_texts(col("text"), col("loss_spans"))
    expected_branches = [
        (1, 4, ["shared", "good"]),
        (2, 4, ["fair"]),
        (3, 2, ["other"]),
    ]
    assert collect_sorted_rows(
        formatted_df, "conv_id", "branch", "n_turns", trained_texts
    ) == [(conv_id, *branch) for conv_id in (0, 1) for branch in expected_branches]
    assert gathered_conv_ids == [(0,)]
