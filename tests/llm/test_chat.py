"""Tests for chat formatting and turn order validation. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, inline, lit, when

from adfunnel.llm.chat import (
    ChatTemplate,
    validate_turn_order,
    format_conversations,
    build_turn_segments,
)
from adfunnel.llm.queries import chat_digests
from tests.llm.samples import get_executed_plan, generate_text

TAGGED_TEMPLATE = ChatTemplate(
    "<|start|>", "\n", "<|end|>", "", escape="~", loss_on_turn_end=True
)
FRAGMENTS = [
    "\\",
    "~",
    *"0123#: \n",
    "### ",
    ": ",
    "</turn>",
    "</tu",
    "rn>",
    "<|end|>",
    "🙂",
]


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit("extra") for name in ("turns", "segments", "run", "status")}
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_formats_segments_with_loss_mask(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", "### hi \\"), (1, 1, "assistant", "a</turn>")]
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == "### user: \\1hi \\0</turn>\n### assistant: a\\2</turn>\n"
    assert [
        (segment.kind, segment.text) for segment in row.segments if segment.loss
    ] == [("content", "a\\2")]
    (row,) = format_conversations(turns_df, TAGGED_TEMPLATE).collect()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a</turn>",
        "<|end|>",
    ]


def test_state_machine_validates_role_order(spark):
    cases = [
        (["system", "user", "assistant", "tool", "assistant"], "complete", None),
        (["user", "assistant", "user"], "unfinished", None),
        (["assistant"], "out_of_order", 0),
        (["user", "user", "assistant"], "out_of_order", 1),
        (["user", "assistant", "system", "user"], "out_of_order", 2),
        (["user", None], "out_of_order", 1),
        (["user", "narrator"], "out_of_order", 1),
    ]
    rows = [
        (conv_id, turn_index, role, "x")
        for conv_id, case in enumerate(cases)
        for turn_index, role in enumerate(case[0])
    ]
    for validated_df in (
        format_conversations(make_turns_df(spark, rows)),
        validate_turn_order(make_turns_df(spark, rows), part_turns=2),
    ):
        actual = (
            validated_df.orderBy("conv_id").select("status", "refused_turn").collect()
        )
        assert list(map(tuple, actual)) == [case[1:] for case in cases]


def test_large_conversation_is_validated_and_segmented_in_chunks(spark):
    role = when((col("id") % 2 == 0) | (col("id") == 250_001), "user").otherwise(
        "assistant"
    )
    turns_df = (
        spark.range(300_000)
        .select(lit(1), "id", role, lit("x"))
        .toDF("conv_id", "turn", "role", "text")
    )
    assert validate_turn_order(turns_df).collect() == [(1, "out_of_order", 250_001)]
    assert (
        build_turn_segments(turns_df).select(inline("segments")).filter("loss").count()
        == 149_999
    )


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [(random_text(), random_text()) for _ in range(4)]
        for conv_id in range(500)
    }
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    parsed_df = format_conversations(make_turns_df(spark, rows), template).select(
        "conv_id", template.parse(col("text"))
    )
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns in parsed_df.collect()
    } == conversations


@pytest.mark.parametrize(
    "change",
    [{"turn_end": "##"}, {"turn_start": "\\t"}, {"role_end": ""}, {"escape": "1"}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_digests_handle_edge_case_rows(spark):
    ordered_turns = [
        (0, "user", None),
        (1, "assistant", "a🙂\\"),
        (1, "assistant", "a🙂\\"),
        (1, "user", "tied"),
    ]
    ordered_turns += [
        (2, None, ""),
        (3, "assistant", generate_text(1, 50_000)),
        (None, "assistant", "### last"),
    ]
    (row,) = chat_digests(
        make_turns_df(spark, [(None, *turn) for turn in ordered_turns])
    ).collect()
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = "".join(text for _, role, text in ordered_turns if role == "assistant")
    assert row[:5] == (
        None,
        7,
        sha256_hex(transcript),
        len(loss_text),
        sha256_hex(loss_text),
    )
    assert row.formatted_chars > len(transcript)
    assert chat_digests(make_turns_df(spark, [])).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    digests_df = chat_digests(turns_df)
    assert get_executed_plan(digests_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(digests_df)
    transcripts = {}
    for row in turns_df.orderBy("turn").collect():
        transcripts[row.conv_id] = (
            f"{transcripts.get(row.conv_id, '')}{row.role}\n{row.text}\n"
        )
    assert {row.conv_id: row.turns_sha256 for row in digests_df.collect()} == {
        k: sha256_hex(v) for k, v in transcripts.items()
    }
