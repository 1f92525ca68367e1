"""Tests for reply tree traversal and chat template round trips. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from logtally.llm import chat
from tests.builders import index_by
from tests.llm.builders import EDGE_CASE_TEXTS, rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted(formatted):
    text = F.col("formatted")
    spans = F.col("loss_spans")
    turns = chat.parse_turns(text)
    loss_texts = chat.masked_texts(text, spans)
    return formatted.withColumns({"turns": turns, "loss": loss_texts})


def branch_message_ids(spark, nodes, max_branches):
    """Return the message IDs along each formatted branch.

    Each node is a ``(conv_id, message_id, parent_id, score)`` tuple.
    """
    values = [
        (conv_id, n, parent, "user", str(n), score)
        for conv_id, n, parent, score in nodes
    ]
    parsed = parse_formatted(
        chat.format_reply_trees(rows(spark, values, MESSAGE_SCHEMA), max_branches)
    )
    parsed = index_by(parsed, "conv_id", "branch")
    return {key: [int(turn.text) for turn in row.turns] for key, row in parsed.items()}


@pytest.mark.parametrize("branches", [None, 2])
def test_branches_match_leaf_to_root_traversal(spark, branches):
    rng, nodes, expected = random.Random(1), [], {}
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (2, 1), (33, 1), (60, 3), (80, 80)]
    ):
        parents = {
            n: rng.randrange(max(0, n - lookback), n) if n else None
            for n in range(size)
        }
        scores = {n: rng.choice([0.0, 0.5, 1.0]) for n in parents}
        nodes += [(conv_id, n, parents[n], scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-sum(map(scores.get, p)) / len(p), -len(p), p[-1], p) for p in paths
        )
        expected |= {
            (conv_id, rank): path
            for rank, (*_, path) in enumerate(ranked[:branches], 1)
        }
    assert branch_message_ids(spark, nodes, branches) == expected


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    nodes = [
        (0, 1, 99, None),
        (0, 2, 1, float("nan")),
        (0, 2, 1, float("nan")),
        (0, 3, 1, 0.1),
    ]
    nodes += [
        (1, 1, 2, 9.0),
        (1, 2, 3, 9.0),
        (1, 3, 1, 9.0),
        (1, 4, 3, 9.0),
        (1, 5, 5, 9.0),
    ]
    nodes += [(1, 6, None, float("inf")), (None, 1, None, 1.0), (2, None, None, 1.0)]
    assert branch_message_ids(spark, nodes, None) == {
        (0, 1): [1, 3],
        (0, 2): [1, 2],
        (1, 1): [6],
    }
    assert branch_message_ids(spark, [], 1) == {}


def test_renders_chat_template_with_loss_mask(spark):
    turns = rows(
        spark, [(7, 1, "assistant", "é<|im_end|>"), (7, 0, "user", "😀")], TURN_SCHEMA
    )
    formatted = chat.format_reply_trees(chat.turns_to_reply_trees(turns))
    row = formatted.first()
    assert row.formatted == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert row.loss_spans == [(51, 12)]
    all_turns = "user\n😀\nassistant\né<|im_end|>\n"
    loss_text = "é<|im_end|>"
    digests = [sha256(text.encode()).hexdigest() for text in (all_turns, loss_text)]
    assert chat.audit_formatted(formatted).collect() == [
        (7, 2, digests[0], 11, digests[1], 74)
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(2)
    fragments = [*"<|\\\n﻿￾😀", "$1", "<|im_end|>\n", "<|im_start|>assistant\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=5)) for _ in range(200)),
    ]
    texts.append("<" + "\\" * 300_000)
    roles = ["assistant", "assistant", "user", None, "tool\n<|im_end|> 100%+"]
    values = [(n % 2, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    conflicting_cols = {"score": F.lit("x"), "depth": F.lit("x")}
    turns = rows(spark, values, TURN_SCHEMA).withColumns(conflicting_cols)
    actual = index_by(
        parse_formatted(chat.format_reply_trees(chat.turns_to_reply_trees(turns))),
        "conv_id",
    )
    for conv_id in (0, 1):
        expected = [(role or "", text or "") for _, _, role, text in values[conv_id::2]]
        assert actual[conv_id].turns == expected
        assert actual[conv_id].loss == [
            text for role, text in expected if role == "assistant"
        ]
        assert actual[conv_id].formatted.count("<|") == 2 * len(expected)


def test_reply_trees_preserve_tied_duplicate_and_unnumbered_turns(spark):
    ordered = [(0, "a", None), (0, "a", "x"), (0, "a", "x"), (0, None, "a")]
    ordered += [(5, "a", "a"), (None, "a", "a")]
    turns = rows(spark, [(1, *turn) for turn in reversed(ordered)], TURN_SCHEMA)
    messages = (
        chat.turns_to_reply_trees(turns)
        .orderBy("message_id")
        .select("parent_id", "role", "text")
    )
    assert messages.collect() == [
        (n, role, text) for n, (_, role, text) in enumerate(ordered)
    ]
