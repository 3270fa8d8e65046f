"""Tests for conversation snapshot deduplication and chat template rendering. All chat turns are synthetic."""

import random
import re

from tests.llm.corpora import collect_sorted_tuples, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.chat import ChatTemplate, format_chats
from tillhouse.operators.frames import create_small_table

BRACKET_TEMPLATE = ChatTemplate(opening="<<", separator=":", closing=">>", gap=" ")


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_table(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def expected_maximal_conversations(
    conversations: dict[int, list],
) -> list[tuple[int, list, int]]:
    """Return (smallest ID, turns, copy count) for each distinct conversation that is not a prefix of a longer one."""
    all_conversations = list(conversations.values())
    return [
        (conv_id, turns, all_conversations.count(turns))
        for conv_id, turns in sorted(conversations.items())
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    ]


def test_renders_only_maximal_conversations(strained_spark):
    rng = random.Random(1)
    choices = [("user", "hi"), ("user", "ho"), ("assistant", "hi")]
    conversations = {
        conv_id: [choices[0], *rng.choices(choices, k=rng.randrange(5))]
        for conv_id in range(120)
    }
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert collect_sorted_tuples(
        format_chats(make_turns_df(strained_spark, rows), BRACKET_TEMPLATE),
        ["conv_id", "text", "n_copies"],
    ) == [
        (conv_id, "".join(f"<<{role}:{text}>> " for role, text in turns), n_copies)
        for conv_id, turns, n_copies in expected_maximal_conversations(conversations)
    ]


def test_query_renders_chatml_with_loss_spans_on_assistant_turns(spark, sample_dir):
    conversations = {}
    for row in sorted(
        spark.read.parquet(f"{sample_dir}/conversations.parquet").collect()
    ):
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    rendered = sorted(queries.formatted_chats(spark, sample_dir).collect())
    for row, (conv_id, turns, _) in zip(
        rendered, expected_maximal_conversations(conversations), strict=True
    ):
        assert row.conv_id == conv_id
        assert row.text == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        replies = [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]
        assert [row.text[start:end] for start, end in row.loss_spans] == replies


def test_handles_edge_case_rows(spark):
    long_text = "x" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 5, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 7, "user", "b"),
        (3, 7, "user", "a"),
    ]
    rows += [
        (4, 0, "user", long_text),
        (4, 1, "user", ">> <<assistant:"),
        (4, 2, "assistant", "é"),
    ]
    with_nulls, with_ties, *parts = collect_sorted_tuples(
        format_chats(make_turns_df(spark, rows), BRACKET_TEMPLATE, turns_per_part=2)
    )
    assert with_nulls == (1, 0, 2, 1, "<<unknown:>> <<user:last>> ", [])
    assert with_ties[:4] == (2, 0, 2, 2)
    assert parts == [
        (4, 0, 3, 1, f"<<user:{long_text}>> <<user:>\u200b> <\u200b<assistant:>> ", []),
        (4, 1, 3, 1, "<<assistant:é>> ", [(12, 15)]),
    ]


def test_splits_skewed_and_regular_conversations_consistently(strained_spark):
    lengths = {1: 200, **dict.fromkeys(range(3, 40), 7)}
    rows = [
        (conv_id, turn, "user", f"{conv_id}.{turn}")
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    skewed_snapshot = [(2, *row[1:]) for row in rows[:150]]
    duplicate_rows = [rows[-1]] * 200
    rendered_df = format_chats(
        make_turns_df(strained_spark, rows + skewed_snapshot + duplicate_rows),
        BRACKET_TEMPLATE,
        turns_per_part=3,
    )
    assert collect_sorted_tuples(
        rendered_df, ["conv_id", "part", "n_turns", "text"]
    ) == [
        (
            conv_id,
            start // 3,
            length,
            "".join(
                f"<<user:{conv_id}.{turn}>> "
                for turn in range(length)[start : start + 3]
            ),
        )
        for conv_id, length in lengths.items()
        for start in range(0, length, 3)
    ]


def test_shuffles_text_once_for_regular_conversations(
    strained_spark, sample_dir, capsys
):
    queries.formatted_chats(strained_spark, sample_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("text#" in columns or "piece#" in columns for columns in exchange_inputs)
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []
