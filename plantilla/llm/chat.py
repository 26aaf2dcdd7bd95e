"""Format conversations as training text with a loss mask, using only Spark built-in functions.

A `ChatTemplate` defines the markup and a finite-state machine whose state is the previous turn's
role. For each turn, the machine validates the transition and emits the turn's segments.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.operators.ordering import (
    find_skewed_keys,
    slice_skewed_keys,
    with_previous,
)

_ESCAPE = "\\"
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markup, loss masking rules and allowed role transitions for a chat format.

    A turn is rendered as `opening`, role, `separator`, text, `closing`. The text of roles in
    `learned_roles` is included in the loss, as is its `closing` if `learn_closing` is set. Text is
    escaped so that it cannot inject an opening, a closing or any of the `reserved` strings.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    reserved: Sequence[str] = ("</turn>",)
    learned_roles: Sequence[str] = ("assistant",)
    learn_closing: bool = False
    first_roles: Sequence[str] = ("system", "user")
    last_roles: Sequence[str] = ("assistant",)
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )

    def __post_init__(self) -> None:
        controls = [*self._controls[1:], self.separator]
        if len(controls) > 9 or any(
            not c or c[0].isdigit() or _ESCAPE in c for c in controls
        ):
            raise ValueError(
                "use up to 9 control strings without a backslash or a leading digit"
            )
        for marker in (self.separator, self.closing):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} overlaps itself, so its place would be ambiguous"
                )

    @property
    def _controls(self) -> list[str]:
        return [_ESCAPE, self.opening, self.closing, *self.reserved]

    def escape(self, text: Column, *extra_controls: str) -> Column:
        """Escape backslashes, control strings and `extra_controls` as a backslash and a digit."""
        for digit, control in enumerate([*self._controls, *extra_controls]):
            text = F.replace(text, F.lit(control), F.lit(f"{_ESCAPE}{digit}"))
        return text

    def unescape(self, text: Column, *extra_controls: str) -> Column:
        """Undo `escape`."""
        for digit, control in reversed(
            list(enumerate([*self._controls, *extra_controls]))
        ):
            text = F.replace(text, F.lit(f"{_ESCAPE}{digit}"), F.lit(control))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Return one turn as an array of segments, each with its `text` and its `loss` flag."""
        is_trainable = role.isin(*self.learned_roles)
        escaped_role = self.escape(role, self.separator)
        parts = [
            (
                F.concat(F.lit(self.opening), escaped_role, F.lit(self.separator)),
                F.lit(False),
            ),
            (self.escape(text), is_trainable),
            (F.lit(self.closing), is_trainable & F.lit(self.learn_closing)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Return whether `role` may follow `previous_role`, which is null for the first turn."""
        allowed = F.when(previous_role.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(previous_role == from_role, role.isin(*to_roles))
        return allowed.otherwise(False)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each with `role` and `text`."""
        raw_turns = F.split(formatted, re.escape(self.closing))
        role_text_pairs = F.transform(
            F.filter(raw_turns, lambda turn: turn != ""),
            lambda turn: F.split(
                F.substr(turn, F.lit(len(self.opening) + 1)),
                re.escape(self.separator),
                2,
            ),
        )
        return F.transform(
            role_text_pairs,
            lambda pair: F.struct(
                self.unescape(pair[0], self.separator).alias("role"),
                self.unescape(pair[1]).alias("text"),
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return each turn's `conv_id`, `turn`, `role`, `segments` and `fault` (null if valid).

    Invalid turns are still formatted. Turns are ordered by number (nulls last), role and text, and
    duplicate rows are retained. A null role or text becomes an empty string, and rows with a null
    `conv_id` form one conversation. Other columns are ignored.

    Very long conversations are split into slices, with the last state of each carried into the
    next, so that no single task has to hold the whole conversation.
    """
    df = turns.select(
        "conv_id",
        "turn",
        F.col("turn").isNull().alias("unnumbered"),
        *(
            F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
            for c in ("role", "text")
        ),
    )
    sliced = slice_skewed_keys(
        df, "conv_id", _TURN_SORT_COLUMNS[:-1], find_skewed_keys(df, "conv_id")
    )
    role = F.col("role")
    validation_error = (
        F.when(~role.isin(*template.next_roles), "unknown role")
        .when(F.col("unnumbered"), "unnumbered turn")
        .when(F.col("previous.turn") == F.col("turn"), "repeated turn")
        .when(~template.allows(F.col("previous.role"), role), "role out of order")
    )
    return with_previous(
        sliced, "conv_id", _TURN_SORT_COLUMNS, ["turn", "role"]
    ).select(
        "conv_id",
        "turn",
        "role",
        template.segments(role, F.col("text")).alias("segments"),
        validation_error.alias("fault"),
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one training example per `conv_id`, with its `text`, `segments` and first `fault`.

    Applies the rules of `format_turns`, and flags a conversation as "unfinished" if its final role
    is not in `template.last_roles`. Each example is one row, which Spark limits to 2 GB; write the
    result of `format_turns` instead if a conversation may approach that limit.
    """
    turn_struct = F.struct(F.col("turn").isNull(), "turn", "role", "segments", "fault")
    sorted_turns = F.sort_array(F.collect_list(turn_struct)).alias("steps")
    is_finished = F.element_at("steps.role", -1).isin(*template.last_roles)
    first_error = F.get(F.array_compact("steps.fault"), 0)
    return (
        format_turns(turns, template)
        .groupBy("conv_id")
        .agg(sorted_turns)
        .withColumn("segments", F.flatten("steps.segments"))
        .select(
            "conv_id",
            F.array_join("segments.text", "").alias("text"),
            "segments",
            F.coalesce(first_error, F.when(~is_finished, "unfinished")).alias("fault"),
        )
    )


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute checksums for verifying turns and loss masks.

    `turns_sha256` hashes the newline-terminated role and text of each of the `n_turns` turns.
    `loss_chars` and `loss_sha256` are the length and hash of the unescaped text included in the loss.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = examples.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learned": template.unescape(F.array_join(loss_texts, "")),
        }
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "fault",
    )
