"""Tests for chat template formatting and round-trip parsing. All turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from casecast.llm.chat import ChatTemplate, format_conversations
from casecast.llm.queries import compute_conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows):
    turns_by_conv = {}
    normalized = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(normalized, key=lambda row: row[1:]):
        turns_by_conv.setdefault(conv_id, []).append((role, text))
    for conv_id, turns in turns_by_conv.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", r"C:\dir <b>"),
        (1, 1, "assistant", "a </turn> \U0001f600"),
        (1, 2, "<says>", r"<\turn> <turn>"),
    ]
    result = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).first()
    assert result.text == (
        "<turn>user<says>C:\\dir <b></turn>\n"
        "<turn>assistant<says>a <\\/turn> \U0001f600</turn>\n"
        "<turn><\\says><says><\\\\turn> <\\turn></turn>\n"
    )
    assert [
        result.text[start : start + length] for start, length in result.loss_spans
    ] == ["a <\\/turn> \U0001f600"]
    assert (result.n_turns, result.n_escaped) == (3, 2)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[S]", "$1.", "[/S]", ())]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template, either_limits):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(part for token in template.controls for part in (token[0], token[1:])),
    ]
    fragments += ["\\", "\\", "\n", "é", " ", "assistant"]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, 4, None]),
            rng.choice([None, *range(30)]),
            role,
            make_random_text(),
        )
        for _ in range(100)
        for role in ("user", "assistant", None, make_random_text())
    ]
    rows += rows[:10] + [
        (5, 0, "assistant", text)
        for text in (*EDGE_CASE_TEXTS, generate_text(0, 50_000))
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(2)
    )
    formatted = format_conversations(turns, template, part_chars=2_000)
    actual = (
        compute_conversation_digests(formatted, template)
        .drop("formatted_chars")
        .collect()
    )
    assert set(map(tuple, actual)) == set(expected_digests(rows))


def test_long_conversation_is_split_into_parts(spark):
    rows = [(1, turn, "user", "x" * 76) for turn in range(25)]
    parts = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), part_chars=1_000
    )
    assert sorted(parts.select("part", "n_turns").collect()) == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_malformed_text_parses_to_null(spark):
    valid = "<turn>a<says>b</turn>\n"
    texts = [
        valid,
        "",
        "x" + valid,
        valid + "x",
        valid[:-1],
        "<turn>a</turn>b<says>\n",
        "<turn>" + valid,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = [
        row[0] for row in df.select(ChatTemplate().parse(F.col("text"))).collect()
    ]
    assert parsed == [[("a", "b")], [], None, None, None, None, None]


def test_uses_no_python_udfs_and_handles_empty_input(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = (
        compute_conversation_digests(format_conversations(turns))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas", plan.toString())
    assert format_conversations(turns.where("false")).isEmpty()


@pytest.mark.parametrize(
    "controls", [("<", "<b>", "<c>"), ("<a<", "<b>", "<c>"), ("<a", "<ab", "<c")]
)
def test_ambiguous_templates_are_rejected(controls):
    with pytest.raises(ValueError):
        ChatTemplate(*controls)
