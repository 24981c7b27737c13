"""Format conversations as training text with round-trip validation.

Every turn is rendered, parsed and compared with its source. If the round trip fails because the
turn contains one of the template's control strings, it is retried at the next escape level. Turns
without a conflict are left unchanged. The concatenated text is then validated the same way.
Everything here is a native Spark expression; no Python runs on the executors.

A control string is escaped by inserting a backslash after its first character, so ``</turn>``
becomes ``<\\/turn>`` and cannot be tokenized as a special token. Other backslashes are literal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.operators.scan import scan_groups

CHARS_PER_PART = 2**18

# The regex allowed after a control string's first character at each escape level. Level 1 matches
# only the control strings themselves; level 2 also matches text that already looks escaped.
_ESCAPE_LEVELS = ("", r"\\*")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``divider``, text, ``closing``, newline.

    ``reserved`` lists additional special tokens of the model's tokenizer.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        leading_chars = {"\\", "\n", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] in "\\\n" or leading_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need a first character that occurs nowhere else"
            )
        if any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which must not appear unescaped in a role or text."""
        return (self.opening, self.divider, self.closing, *self.reserved)

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        delimiters = [
            F.lit(delimiter)
            for delimiter in (self.opening, self.divider, self.closing + "\n")
        ]
        return F.concat(delimiters[0], role, delimiters[1], text, delimiters[2])

    def parse(self, rendered: Column) -> Column:
        """Parse ``rendered`` into each turn's ``role`` and ``text``, or null if it is malformed."""
        control_pattern = "|".join(map(_escape_java_regex, self.controls))
        expected = F.lit([self.opening, self.divider, self.closing])

        def parse_turns(fields: Column) -> Column:
            turn_slots = F.array_repeat(
                F.lit(0), ((F.size(fields) - 1) / 3).cast("int")
            )
            delimiters = F.regexp_extract_all(rendered, F.lit(control_pattern), 0)
            separators = F.filter(fields, lambda _, i: i % 3 == 0)
            valid_delimiters = delimiters == F.flatten(
                F.transform(turn_slots, lambda _: expected)
            )
            valid_separators = separators == F.array_prepend(
                F.transform(turn_slots, lambda _: F.lit("\n")), ""
            )
            parsed_turns = F.transform(
                turn_slots,
                lambda _, i: _turn_struct(
                    *(self.unescape(fields[3 * i + offset]) for offset in (1, 2))
                ),
            )
            return F.when(valid_delimiters & valid_separators, parsed_turns)

        return _evaluate_once(F.split(rendered, control_pattern), parse_turns)

    def escape(self, content: Column, level: int) -> Column:
        """Escape a role or text at the given ``level``, from 0 (unchanged) to 2."""
        if level == 0:
            return content
        infix = _ESCAPE_LEVELS[level - 1]
        patterns = (f"{head}(?={infix}{tail})" for head, tail in self._split_patterns())
        return F.regexp_replace(content, "|".join(patterns), r"$0\\")

    def unescape(self, content: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        lookarounds = "|".join(
            rf"(?<={head}.)(?=\\*{tail})" for head, tail in self._split_patterns()
        )
        return F.regexp_replace(content, rf"\\(?:{lookarounds})", "")

    def _split_patterns(self) -> list[tuple[str, str]]:
        """Return regexes for the first character and the remainder of each control string."""
        return [
            (_escape_java_regex(control[0]), _escape_java_regex(control[1:]))
            for control in self.controls
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_chars: int = CHARS_PER_PART,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training texts.

    The result has ``conv_id``, ``part``, ``text``, ``loss_spans``, ``n_turns`` and ``n_escaped``.
    Loss spans give the zero-based ``start`` and the ``length``, in code points, of each text whose
    role is in ``trained_roles``. Each conversation produces one row, unless it exceeds
    ``part_chars``: then a new ``part`` starts for each further chunk of that length, so no task has
    to hold the whole conversation. Turns are never truncated or dropped, regardless of length.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation.
    """
    source_df = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    escaped_df = _escape_for_round_trip(source_df, template)
    sort_keys = [F.col("turn").isNull(), "turn", "role", "text"]
    turn_length = F.length(_render_turn(template))
    offsets_df = scan_groups(
        escaped_df, ["conv_id"], sort_keys, running={"end": turn_length.cast("long")}
    )
    offsets_df = offsets_df.withColumn("start", F.col("end") - turn_length)

    part = F.floor(F.col("start") / part_chars).alias("part")
    sorted_turns = F.array_sort(
        F.collect_list(F.struct("start", "role", "text", "escaped"))
    )
    parts_df = offsets_df.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))

    def build_loss_span(turn: Column) -> Column:
        role, text = _coalesce_escaped_content(
            turn["escaped"], turn["role"], turn["text"]
        )
        header_length = len(template.opening) + F.length(role) + len(template.divider)
        start = turn["start"] - F.col("turns")[0]["start"] + header_length
        return F.struct(
            start.cast("int").alias("start"), F.length(text).alias("length")
        )

    def validate_round_trip(text: Column) -> Column:
        expected_turns = F.transform(
            "turns", lambda turn: _turn_struct(turn["role"], turn["text"])
        )
        error_message = F.format_string(
            "conversation %s does not read back as its turns", "conv_id"
        )
        return F.when(template.parse(text) == expected_turns, text).otherwise(
            F.raise_error(error_message)
        )

    rendered_turns = F.transform(
        "turns",
        lambda turn: template.render(
            *_coalesce_escaped_content(turn["escaped"], turn["role"], turn["text"])
        ),
    )
    trained_turns = F.filter("turns", lambda turn: turn["role"].isin(*trained_roles))
    return parts_df.select(
        "conv_id",
        "part",
        _evaluate_once(F.array_join(rendered_turns, ""), validate_round_trip).alias(
            "text"
        ),
        F.transform(trained_turns, build_loss_span).alias("loss_spans"),
        F.size("turns").alias("n_turns"),
        F.size(F.array_compact("turns.escaped")).alias("n_escaped"),
    )


def extract_trained_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text covered by the loss spans, concatenated with no separator."""
    span_texts = F.transform(
        spans,
        lambda span: template.unescape(
            F.substring(text, span["start"] + 1, span["length"])
        ),
    )
    return F.array_join(span_texts, "")


def _escape_for_round_trip(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add the ``escaped`` role and text at the lowest level that round-trips; null if not needed."""
    role, text = F.col("role"), F.col("text")

    def try_escape_level(level: int) -> tuple[Column, Column]:
        content = template.escape(role, level), template.escape(text, level)
        round_trips = template.parse(template.render(*content)) == F.array(
            _turn_struct(role, text)
        )
        return round_trips, _turn_struct(*content) if level else F.lit(None)

    escaped = F.when(*try_escape_level(0))
    for level in range(1, len(_ESCAPE_LEVELS) + 1):
        escaped = escaped.when(*try_escape_level(level))
    return df.withColumn("escaped", escaped)


def _coalesce_escaped_content(
    escaped: Column, role: Column, text: Column
) -> tuple[Column, Column]:
    return F.coalesce(escaped["role"], role), F.coalesce(escaped["text"], text)


def _render_turn(template: ChatTemplate) -> Column:
    return template.render(
        *_coalesce_escaped_content(F.col("escaped"), F.col("role"), F.col("text"))
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if nested lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def _escape_java_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)
