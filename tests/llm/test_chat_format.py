"""Test reply tree path selection and chat template round trips. All turns are synthetic."""

import math
import random
from hashlib import sha256
from statistics import mean

import pytest
from pyspark.sql import functions as F

from millrace.llm.chat_format import ChatTemplate, format_conversations
from millrace.llm.jobs import chat_format_report
from millrace.llm.reply_trees import find_best_paths
from millrace.plans.explain import count_plan_operators
from tests.support import assert_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def ranked_paths(messages: list[tuple]) -> list[list[int]]:
    parents = {row[1]: row[2] for row in messages}
    scores = {row[1]: row[5] for row in messages}
    paths = [[leaf] for leaf in parents.keys() - parents.values()]
    for path in paths:
        while parents[path[0]] in parents:
            path.insert(0, parents[path[0]])

    def sort_key(path: list[int]) -> tuple:
        path_scores = [scores[node] for node in path if scores[node] is not None]
        return -mean(path_scores) if path_scores else math.inf, -len(path), path[-1]

    return sorted(paths, key=sort_key)


def test_best_paths_match_reference_traversal(frame):
    rng, messages, expected = random.Random(0), [], []
    for conv_id, size, max_offset in [
        (1, 30, 3),
        (2, 200, 200),
        (None, 12, 4),
        (4, 1, 1),
        (5, 16, 1),
    ]:
        tree = [
            (conv_id, node, node - rng.randint(1, max_offset), "user", "", score)
            for node, score in enumerate(rng.choices([None, 0.0, 1.0, 2.0], k=size))
        ]
        messages += tree
        for branch, path in enumerate(ranked_paths(tree)[:3], start=1):
            expected += [
                (conv_id, branch, position, node) for position, node in enumerate(path)
            ]
    result_df = find_best_paths(frame(MESSAGE_SCHEMA, messages), branches=3)
    assert_rows(
        result_df.select("conv_id", "branch", "position", "message_id"), expected
    )


def test_format_conversations_handles_malformed_trees(frame, as_if_large):
    messages = [
        (1, 1, 99, "user", "question", math.nan),
        (1, 2, 1, "assistant", "poor", 1.0),
        (1, 3, 1, "assistant", "göod </s>", 5.0),
        (1, 3, 1, "assistant", "earlier draft", 2.0),
        (1, None, 1, "assistant", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
        (3, 1, None, None, None, None),
    ]
    conflicting = {
        name: F.lit("x") for name in ("tree", "node", "branch", "position", "formatted")
    }
    df = format_conversations(frame(MESSAGE_SCHEMA, messages).withColumns(conflicting))
    prefix = "<s>[ROLE]user[/ROLE]question</s>[ROLE]assistant[/ROLE]"
    assistant_span = (len(prefix), len(prefix) + len("göod <\\/s>".encode()))
    assert sorted(df.collect()) == [
        (1, 1, 5.0, prefix + "göod <\\/s></s>", [assistant_span]),
        (3, 1, None, "<s>[ROLE][/ROLE]</s>", []),
    ]
    assert not [
        op for op in count_plan_operators(df) if "Python" in op or "Arrow" in op
    ]


def test_arbitrary_text_round_trips_through_template(frame):
    rng = random.Random(1)
    parts = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "[",
        "/s>",
        "ROLE]",
        "$1",
        "\n",
        "😀",
        "a",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(300)]
    roles = ["user", "assistant", "assistant", "system", "</s>[ROLE]", None]
    turns = [
        (rng.choice([None, *range(50)]), rng.choice([None, *range(9)]), role, text)
        for text in [*texts, None, "é" * 300_000]
        for role in [rng.choice(roles)]
    ]
    turns += turns[:5]

    expected = []
    for conv_id in {row[0] for row in turns}:
        conv_turns = sorted(
            (turn is None, turn, role is None, role or "", text or "")
            for turn_conv_id, turn, role, text in turns
            if turn_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1])
        )
    assert_rows(
        chat_format_report(frame(TURN_SCHEMA, turns)).drop("formatted_chars"), expected
    )


def test_empty_input_returns_no_conversations(frame):
    assert chat_format_report(frame(TURN_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("turn_end", ["#", "<<end>>", "\\end", "a\\b"])
def test_rejects_ambiguous_control_tokens(turn_end):
    with pytest.raises(ValueError, match="could not be told"):
        ChatTemplate(turn_end=turn_end)
