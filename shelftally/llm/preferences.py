"""Format chosen/rejected conversation pairs using only built-in Spark expressions."""

import operator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from shelftally.llm.columns import prefix_scan, sanitize_text
from shelftally.operators.lookups import Lookup, join_lookups
from shelftally.operators.ordering import number_rows
from shelftally.operators.stacking import union_by_name
from shelftally.workspace import materialize

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``header`` (``%s`` is the role), its text, ``end`` and ``separator``."""

    header: str = "<|im_start|>%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, lambda turn: self._turn(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: ``(start, end)`` of each rendered reply and its end marker."""

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.separator)
            start = end - len(self.end) - length(turn.text)
            bounds = struct(start.alias("start"), end.alias("end"))
            return when(turn.role == self.trained_role, bounds)

        ends = prefix_scan(
            transform(turns, lambda turn: length(self._turn(turn))), operator.add
        )
        return F.filter(
            zip_with(turns, ends, build_span), lambda bounds: bounds.isNotNull()
        )

    def _turn(self, turn: Column) -> Column:
        suffix = lit(self.end + self.separator)
        return concat(format_string(self.header, turn.role), turn.text, suffix)


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render each pair as a shared ``prompt`` with ``chosen`` and ``rejected`` completions.

    Both inputs contain turns ``(conv_id, turn, role, text)`` and are paired on ``conv_id``. The
    prompt is their common prefix: the first ``prompt_turns`` turns, which match on role and text.
    ``chosen_mask`` and ``rejected_mask`` list the code point spans of each completion to train on,
    and a pair is ``usable`` if both are non-empty. Identical conversations have no completions and
    an unmatched conversation has no prompt; neither is usable.

    To bound task memory, conversations are split into one row per ``turns_per_part`` turns.
    Concatenating the rows in ``part`` order gives the full text; nothing is truncated.

    Duplicate rows count once. Null text becomes empty, a null role becomes ``unknown``, null turn
    numbers sort first, and ties are broken by role and text. Turns with a null ``conv_id`` are
    dropped. Other columns are ignored regardless of name, and empty inputs return no pairs.
    """
    turns = union_by_name(map(_select_turns, (chosen, rejected), _SIDES))
    oversized = (
        turns.groupBy("conv_id", "side").count().filter(col("count") > turns_per_part)
    )
    long_conv_ids = Lookup.measure(
        oversized.select("conv_id").distinct(), ["conv_id"], "left_semi"
    )
    short_conv_turns = join_lookups(turns, replace(long_conv_ids, how="left_anti"))
    parts = _compare_turn_prefixes(
        short_conv_turns.withColumn("part", lit(0).cast("long"))
    )
    if long_conv_ids.size_bytes:
        parts = parts.unionByName(
            _partition_long_conversations(
                join_lookups(turns, long_conv_ids), turns_per_part
            )
        )

    prefix_length = col("agreeing")
    completions = {
        side: F.slice(side, prefix_length + 1, size(side) - prefix_length)
        for side in _SIDES
    }
    rendered = parts.select(
        "conv_id",
        "part",
        prefix_length.alias("prompt_turns"),
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )
    min_replies = least(size("chosen_mask"), size("rejected_mask"))
    return rendered.withColumn("usable", min_replies > 0)


def _select_turns(conversations: DataFrame, side: str) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown")).alias("role")
    turn = struct(
        col("turn").cast("long").alias("number"),
        role,
        sanitize_text("text").alias("text"),
    )
    valid_turns = conversations.filter(col("conv_id").isNotNull())
    return valid_turns.select("conv_id", lit(side).alias("side"), turn.alias("turn"))


def _partition_long_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations with a range sort. Parts after the sides diverge have no prompt."""
    keys = ["conv_id", "side"]
    numbered = number_rows(turns.distinct(), [*keys, "turn"], "position")
    starts = Lookup.measure(
        numbered.groupBy(*keys).agg(F.min("position").alias("start")), keys
    )
    part = floor((col("position") - col("start")) / turns_per_part)
    parts = materialize(
        _compare_turn_prefixes(join_lookups(numbered, starts).withColumn("part", part))
    )

    divergent_parts = parts.filter(col("agreeing") < greatest(*map(size, _SIDES)))
    first_divergence = Lookup.measure(
        divergent_parts.groupBy("conv_id").agg(F.min("part").alias("fork")), ["conv_id"]
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("agreeing"))
    return (
        join_lookups(parts, first_divergence)
        .withColumn("agreeing", prefix_length)
        .drop("fork")
    )


def _compare_turn_prefixes(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per part, with the common prefix length as ``agreeing``."""

    def collect_sorted_turns(side: str) -> Column:
        return array_sort(collect_set(when(col("side") == side, col("turn")))).alias(
            side
        )

    def turns_differ(left: Column, right: Column) -> Column:
        return ~(left.role.eqNullSafe(right.role) & left.text.eqNullSafe(right.text))

    parts = turns.groupBy("conv_id", "part").agg(*map(collect_sorted_turns, _SIDES))
    mismatches = array_append(zip_with(*_SIDES, turns_differ), True)
    return parts.withColumn(
        "agreeing", (array_position(mismatches, True) - 1).cast("int")
    )
