"""Tests for conversation snapshot deduplication and chat template rendering. All turns are synthetic."""

import random

from panelflow.llm import queries
from panelflow.llm.chat import (
    ChatTemplate,
    format_conversations,
    deduplicate_conversations,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import make_df, run_reference_sql, with_conflicting_columns

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
SHORT_TEMPLATE = ChatTemplate("<", ">", ";")


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = [
        tuple(rng.choices(turns, [5, 2, 1, 1], k=rng.randint(1, 6))) for _ in range(300)
    ]
    rows = [
        (conv_id, conv_id + 3 * index, *turn)
        for conv_id, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = sorted(
        (chats.index(chat), len(chat), chats.count(chat))
        for chat in set(chats) - prefixes
    )
    assert (
        sorted(
            deduplicate_conversations(
                make_df(spark, rows, SCHEMA), max_turns_per_row=2
            ).collect()
        )
        == expected
    )


def test_renders_edge_case_turns_with_loss_mask_spans(spark):
    long_text = "é" * 300_000
    rows = [(1, 0, "user", "hi😀"), (1, 1, "assistant", "yes")] * 2 + [
        (2, 0, "user", "hi😀")
    ]
    rows += [
        (3, None, "assistant", None),
        (3, 5, None, long_text),
        (None, 0, "user", "lost"),
    ]
    rows += [(4, 0, "user", "tie"), (4, 0, "user", "other")]
    turns = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "part", "digest", "position", "length"
    )
    first, third, tied = sorted(format_conversations(turns, SHORT_TEMPLATE).collect())
    assert first == (1, 0, 2, 1, "<user>hi😀;<assistant>yes;", [(21, 25)])
    assert (
        third.text == f"<unknown>{long_text};<assistant>;"
        and third.text[slice(*third.learned_spans[0])] == ";"
    )
    assert (
        sorted(tied.text.split(";")) == ["", "<user>other", "<user>tie"]
        and tied.learned_spans == []
    )
    assert format_conversations(turns.limit(0)).collect() == []


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, length in ((1, 230), (2, 250))
        for turn in range(length)
    ]
    parts = sorted(
        format_conversations(
            make_df(spark, rows, SCHEMA), SHORT_TEMPLATE, max_turns_per_row=100
        ).collect()
    )
    assert [row[:3] for row in parts] == [(2, 0, 250), (2, 1, 250), (2, 2, 250)]
    assert "".join(row.text for row in parts) == "".join(
        f"<user>{turn};" for turn in range(250)
    )


def test_deduplicates_snapshots_at_part_boundaries_and_repeated_rows(spark):
    lengths = {1: 3, 2: 4, 3: 8, 4: 8}
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id, length in lengths.items()
        for turn in range(length)
    ]
    rows += [(5, 0, "user", "again")] * 500 + [
        (6, turn, "tool", "") for turn in range(4)
    ]
    parts = sorted(
        format_conversations(
            make_df(spark, rows, SCHEMA), SHORT_TEMPLATE, max_turns_per_row=4
        ).collect()
    )
    assert [row[:5] for row in parts] == [
        (3, 0, 8, 2, "<user>0;<user>1;<user>2;<user>3;"),
        (3, 1, 8, 2, "<user>4;<user>5;<user>6;<user>7;"),
        (5, 0, 1, 1, "<user>again;"),
        (6, 0, 4, 1, "<tool>;" * 4),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    transcripts = queries.chat_transcripts(spark, data_dir).select(
        "conv_id", "n_turns", "n_copies", "text"
    )
    assert_same_rows(
        transcripts.toArrow(), run_reference_sql("maximal_transcripts", data_dir)
    )
