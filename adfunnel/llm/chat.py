"""Format conversations as training text with a loss mask, using only built-in column functions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    isnull,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

# State machine for turn order, as {state: {allowed role: next state}}.
ROLE_TRANSITIONS = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are formatted, which roles contribute to the loss, and which turn orders are valid.

    A turn consists of ``turn_start``, the role, ``role_end``, the text, ``turn_end`` and ``separator``. In the text,
    the ``escape`` character and both turn markers are replaced with ``escape`` plus a digit. In the role, ``role_end``
    is escaped as well. This prevents text from injecting a turn and keeps the formatting reversible.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    first_state: str = "start"
    final_states: Sequence[str] = ("answered",)

    def __post_init__(self):
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("escape must be one character other than a digit")
        for marker in self._in_roles[1:]:
            is_self_overlapping = any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            )
            if (
                not marker
                or self.escape in marker
                or marker[0].isdigit()
                or is_self_overlapping
            ):
                raise ValueError(
                    f"{marker!r} could not be told apart from escaped text"
                )

    @property
    def _in_texts(self) -> list[str]:
        return [self.escape, self.turn_start, self.turn_end]

    @property
    def _in_roles(self) -> list[str]:
        return [*self._in_texts, self.role_end]

    def _escaped(self, text: Column, markers: list[str]) -> Column:
        text = coalesce(text, lit(""))
        for code, marker in enumerate(markers):
            text = replace(text, lit(marker), lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for code, marker in reversed(list(enumerate(self._in_roles))):
            text = replace(text, lit(f"{self.escape}{code}"), lit(marker))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as an array of (``kind``, ``text``, ``loss``) structs."""
        is_loss_role = coalesce(role.isin(*self.loss_roles), lit(False))
        header = concat(
            lit(self.turn_start),
            self._escaped(role, self._in_roles),
            lit(self.role_end),
        )
        parts = [
            ("header", header, lit(False)),
            ("content", self._escaped(text, self._in_texts), is_loss_role),
            (
                "end",
                lit(self.turn_end + self.separator),
                is_loss_role & lit(self.loss_on_turn_end),
            ),
        ]
        return array(
            [
                struct(lit(k).alias("kind"), t.alias("text"), loss.alias("loss"))
                for k, t, loss in parts
            ]
        )

    def walk(self, roles: Column, first_state: str) -> Column:
        """Run the state machine. Return the end ``state`` (null if a role is rejected) and ``accepted`` turn count."""

        def apply_transition(acc: Column, role: Column) -> Column:
            next_state = coalesce(
                *(
                    when((acc.state == source) & (role == allowed_role), target)
                    for source, role_targets in self.transitions.items()
                    for allowed_role, target in role_targets.items()
                )
            )
            return _run_state(
                next_state, acc.accepted + next_state.isNotNull().cast("long")
            )

        return aggregate(roles, _run_state(lit(first_state), lit(0)), apply_transition)

    def judge(self, run: Column) -> list[Column]:
        """Derive the ``status`` and ``refused_turn`` columns from a state machine run over a full conversation."""
        is_rejected = run.state.isNull()
        is_complete = run.state.isin(*self.final_states)
        status = (
            when(is_rejected, "out_of_order")
            .when(is_complete, "complete")
            .otherwise("unfinished")
        )
        return [
            status.alias("status"),
            when(is_rejected, run.accepted).alias("refused_turn"),
        ]

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(formatted_turn: Column) -> Column:
            body = substr(formatted_turn, lit(len(self.turn_start) + 1))
            role = substring_index(body, self.role_end, 1)
            text = substr(body, F.length(role) + len(self.role_end) + 1)
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(
                split(formatted, re.escape(self.turn_end + self.separator)), ""
            ),
            parse_turn,
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``conv_id`` from rows with ``turn``, ``role`` and ``text``.

    ``segments`` lists the example's parts with their loss flags, and ``text`` concatenates them. ``status`` is
    ``complete``, ``unfinished`` (valid order, but not ending in a final state) or ``out_of_order``, in which case
    ``refused_turn`` is the zero-based index of the first invalid turn. Conversations are formatted regardless of
    status; filtering is left to the caller.

    Rows are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept as separate turns. A null
    text or role is formatted as an empty string, and a null role is invalid in every state. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input produces empty output.

    Each example must fit in a single Spark row. ``build_turn_segments`` and ``validate_turn_order`` produce the same
    segments and validation results for conversations of any size.
    """
    grouped_df = turns.groupBy("conv_id").agg(
        _collect_sorted("turn", "role", "text").alias("turns")
    )
    segments = flatten(
        transform("turns", lambda turn: template.segments(turn.role, turn.text))
    )
    run = template.walk(col("turns.role"), template.first_state)
    examples_df = grouped_df.select(
        "conv_id", segments.alias("segments"), run.alias("run")
    )
    text = array_join("segments.text", "").alias("text")
    return examples_df.select("conv_id", text, "segments", *template.judge(col("run")))


def build_turn_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each row's ``conv_id``, ``turn`` and ``segments`` without a shuffle. A null text or role becomes empty."""
    return turns.select(
        "conv_id", "turn", template.segments(col("role"), col("text")).alias("segments")
    )


def validate_turn_order(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Return ``conv_id``, ``status`` and ``refused_turn`` as in ``format_conversations``, computed in chunks.

    The state machine runs over each chunk of ``part_turns`` turn numbers from every possible start state. Only those
    results are merged, so a full conversation is never collected into one row.
    """
    states = list(template.transitions)
    chunk_id = floor(col("turn") / part_turns).alias("part")
    chunks_df = turns.groupBy("conv_id", chunk_id).agg(
        _collect_sorted("turn", "role").alias("turns")
    )
    chunks_df = chunks_df.withColumn(
        "runs", array([template.walk(col("turns.role"), state) for state in states])
    )

    def merge_runs(acc: Column, chunk_runs: Column) -> Column:
        next_run = get(
            chunk_runs, array_position(lit(states), acc.state).cast("int") - 1
        )
        return _run_state(next_run.state, acc.accepted + zeroifnull(next_run.accepted))

    run = aggregate(
        _collect_sorted("part", "runs").runs,
        _run_state(lit(template.first_state), lit(0)),
        merge_runs,
    )
    return (
        chunks_df.groupBy("conv_id")
        .agg(run.alias("run"))
        .select("conv_id", *template.judge(col("run")))
    )


def _run_state(state: Column, accepted: Column) -> Column:
    return struct(state, accepted).cast("struct<state: string, accepted: long>")


def _collect_sorted(order_col: str, *other_cols: str) -> Column:
    """Collect rows into an array sorted by ``order_col``, nulls last, and then by the other columns."""
    return sort_array(
        collect_list(
            struct(isnull(order_col).alias("unnumbered"), order_col, *other_cols)
        )
    )
