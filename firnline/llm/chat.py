"""Format conversations for supervised training using a declarative chat template, and parse them back.

A finite-state machine over roles validates the turn order, and each turn becomes text segments with a loss flag.
The state is the previous role, so each turn depends only on its predecessor and a conversation too long for one task
can be split across tasks. Rendered text is split into parts of bounded length for the same reason.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    lag,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
)

from firnline.llm.frames import null_to_empty
from firnline.operators.ordering import OrderedSeries, nulls_last

# Initial state of the role state machine, before the first turn.
START = None

_ESCAPE = "\\"


def _default_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `role_end`, text, `turn_end` and `separator`.

    `transitions` maps each role, or `START`, to the roles allowed next. Text from `learned_roles` is included in the
    training loss, as are their end markers if `learn_turn_end` is set.

    Text is escaped by doubling backslashes and replacing the start and end markers with a backslash and a digit. Roles
    also have `role_end` escaped. This prevents marker injection and lets `parse` recover every turn exactly.
    """

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "</turn>"
    separator: str = "\n"
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=_default_transitions
    )
    learned_roles: Sequence[str] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(
            not marker or _ESCAPE in marker or marker[0].isdigit()
            for marker in self._markers
        ):
            raise ValueError(
                "A marker must not be empty, hold a backslash or start with a digit."
            )
        if any(
            marker.endswith(marker[:n])
            for marker in self._markers
            for n in range(1, len(marker))
        ):
            raise ValueError(
                "A marker must not end as it starts, or a neighbouring text could complete it."
            )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from `state` to `role` is valid."""
        allowed = lit(False)
        for prev_role, next_roles in self.transitions.items():
            allowed |= state.eqNullSafe(prev_role) & role.isin(list(next_roles))
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as an array of (`text`, `loss`) structs."""
        has_loss = role.isin(list(self.learned_roles))
        header = concat(
            lit(self.turn_start),
            _escape_markers(role, self._markers),
            lit(self.role_end),
        )
        parts = (
            (header, lit(False)),
            (_escape_markers(text, self._markers[:2]), has_loss),
            (lit(self.turn_end), has_loss & lit(self.learn_turn_end)),
            (lit(self.separator), lit(False)),
        )
        return array(
            *(
                struct(content.alias("text"), loss.alias("loss"))
                for content, loss in parts
            )
        )

    def unescape(self, escaped: str) -> str:
        replacements = {_ESCAPE: _ESCAPE} | {
            str(index): marker for index, marker in enumerate(self._markers)
        }
        return re.sub(r"\\(.)", lambda match: replacements[match[1]], escaped)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered conversation or part."""
        start, middle, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end + self.separator)
        )
        pattern = re.compile(f"{start}(.*?){middle}(.*?){end}", re.DOTALL)
        position = 0
        while position < len(formatted):
            turn = pattern.match(formatted, position)
            if turn is None:
                raise ValueError(f"No complete turn starts at character {position}.")
            yield self.unescape(turn[1]), self.unescape(turn[2])
            position = turn.end()

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.turn_end, self.role_end


HEADINGS = ChatTemplate()
CHATML = ChatTemplate(
    turn_start="<|im_start|>", role_end="\n", turn_end="<|im_end|>", learn_turn_end=True
)
TEMPLATES = {"headings": HEADINGS, "chatml": CHATML}


def format_turns(turns: DataFrame, template: ChatTemplate = HEADINGS) -> DataFrame:
    """Validate and format conversation turns (`conv_id`, `turn`, `role`, `text`). Other columns are ignored.

    Returns one row per turn with `conv_id`, `position` (1-based), `role`, `in_order`, `segments` and `offset`, the
    turn's character offset in the formatted conversation. A turn with an invalid role transition has `in_order` set
    to false; it is still formatted, and its role becomes the next state.

    Null roles and texts become empty strings. Null turn numbers sort last, with ties broken by role and text. Duplicate
    rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Empty input gives empty output.
    """
    clean_df = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    segments = template.segments(col("role"), col("text"))
    ordered = OrderedSeries.of(
        clean_df.withColumn("n_chars", _total_length(segments)),
        ["conv_id"],
        [*nulls_last("turn"), "role", "text"],
        row_key=clean_df.columns,
        reach=1,
    )
    with_state = ordered.look_back(lambda window: {"state": lag("role").over(window)})
    return with_state.running_totals(
        {"position": lit(1), "end": col("n_chars")}
    ).select(
        "conv_id",
        "position",
        "role",
        template.allows(col("state"), col("role")).alias("in_order"),
        segments.alias("segments"),
        (col("end") - col("n_chars")).alias("offset"),
    )


def render(formatted_turns: DataFrame, part_chars: int = 2**20) -> DataFrame:
    """Concatenate formatted turns into training texts: `conv_id`, `part`, `text`, `loss_spans` and `n_out_of_order`.

    Conversations longer than `part_chars` are split at turn boundaries; concatenating the parts in order gives the full
    text. Each span holds the `start` and `end` of a range included in the loss, as 0-based code point offsets.
    """
    segments = col("segments")

    def with_start_offset(segment: Column, index: Column) -> Column:
        start = col("offset") + _total_length(F.slice(segments, 1, index))
        return struct(
            start.alias("start"),
            segment["text"].alias("text"),
            segment["loss"].alias("loss"),
        )

    parts = formatted_turns.groupBy(
        "conv_id", floor(col("offset") / part_chars).alias("part")
    ).agg(
        sort_array(flatten(collect_list(transform(segments, with_start_offset)))).alias(
            "segments"
        ),
        F.min("offset").alias("offset"),
        count_if(~col("in_order")).alias("n_out_of_order"),
    )

    def to_span(segment: Column) -> Column:
        start = segment["start"] - col("offset")
        return struct(
            start.alias("start"), (start + length(segment["text"])).alias("end")
        )

    loss_spans = transform(F.filter(segments, lambda segment: segment["loss"]), to_span)
    text = array_join(segments["text"], "")
    return parts.select(
        "conv_id",
        "part",
        text.alias("text"),
        loss_spans.alias("loss_spans"),
        "n_out_of_order",
    )


def _escape_markers(text: Column, markers: Sequence[str]) -> Column:
    text = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
    for index, marker in enumerate(markers):
        text = replace(text, lit(marker), lit(f"{_ESCAPE}{index}"))
    return text


def _total_length(segments: Column) -> Column:
    return aggregate(
        segments,
        lit(0).cast("long"),
        lambda total, segment: total + length(segment["text"]),
    )
