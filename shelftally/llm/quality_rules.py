"""Quality rules with adaptive thresholds per language and source.

Typical word length varies by language and symbol frequency by source, so fixed cutoffs do not work.
Each ratio is sketched over all documents per language and source, and a document fails if it lies
far outside its group's quartiles. Unlike a percentile cutoff, this drops nothing from clean groups.
Sketches are pre-aggregated before the shuffle and thresholds are joined back, so groups can be huge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    exp,
    explode,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from shelftally.llm import quantile_sketch
from shelftally.llm.columns import nest_input_columns, unnest_input_columns
from shelftally.llm.text_statistics import STATISTICS
from shelftally.operators.lookups import Lookup, join_lookups, null_safe_join
from shelftally.workspace import materialize_summary

GROUP_KEYS = ("lang", "source")
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Ratios are noisy below this word count, so the tolerance scales with the standard error.
_SMOOTHING_WORDS = 100


@dataclass(frozen=True)
class QualityRule:
    """An upper bound on the ratio of two statistics, plus a lower bound if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range (IQR), needed for example when a ratio
    is zero in most documents.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Return the ratio for a row of statistics, or null if the text has no words."""
        return try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.02),
    QualityRule("capitals", "n_capitals", "word_chars", 0.04),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.07),
    QualityRule("repetition", "n_repeat_words", "n_words", 0.04),
    QualityRule("echoes", "n_echo_words", "n_words", 0.03),
)


def sketch_ratios(
    stats_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per language, source and ``rule``. Batch results can be unioned."""
    ratios = create_map(
        *(part for rule in rules for part in (lit(rule.name), rule.ratio()))
    )
    values = stats_df.select(*GROUP_KEYS, explode(ratios).alias("rule", "value"))
    return quantile_sketch.build_sketch(values, [*GROUP_KEYS, "rule"], "value")


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 5.0,
    prior_documents: int = 30,
) -> DataFrame:
    """Compute each rule's ``_low``/``_high`` quartiles and ``_tolerance`` per language and source.

    The tolerance is ``iqr_multiplier`` times the IQR. To stop a tiny source from masking its own
    outliers, each group's quartiles are shrunk toward those of its language. The weight of this
    prior decays by a factor of e for every ``prior_documents`` documents in the group.
    """
    keys = [*GROUP_KEYS, "rule"]
    language_keys = ["lang", "rule"]
    merged = materialize_summary(quantile_sketch.merge_sketches(sketches, keys))
    group_quartiles = quantile_sketch.estimate_quantiles(
        merged, keys, low=0.25, high=0.75
    )
    language_sketches = quantile_sketch.merge_sketches(merged, language_keys)
    language_quartiles = quantile_sketch.estimate_quantiles(
        language_sketches, language_keys, usual_low=0.25, usual_high=0.75
    )
    group_weight = 1 - exp(-col("count") / prior_documents)
    low = group_weight * col("low") + (1 - group_weight) * col("usual_low")
    high = group_weight * col("high") + (1 - group_weight) * col("usual_high")

    def aggregate_bounds(rule: QualityRule) -> list[Column]:
        tolerance = iqr_multiplier * greatest(high - low, lit(rule.least_spread))
        return [
            F.max(when(col("rule") == rule.name, value)).alias(f"{rule.name}_{suffix}")
            for suffix, value in {
                "low": low,
                "high": high,
                "tolerance": tolerance,
            }.items()
        ]

    joined = null_safe_join(
        group_quartiles, language_quartiles.drop("count"), language_keys
    )
    return joined.groupBy(*GROUP_KEYS).agg(
        *(bound for rule in rules for bound in aggregate_bounds(rule))
    )


def apply_thresholds(
    stats_df: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (rule names) and ``kept`` (true if nothing failed).

    In any group, a text fails the base checks if it is null, has fewer than ten words, or has over
    20% of its words in repeated windows. A null language or source is treated like any other value.
    A ratio exactly at its threshold passes, as do all ratios in a group without thresholds.
    """
    nested = nest_input_columns(
        stats_df, **{name: col(name) for name in (*GROUP_KEYS, *STATISTICS)}
    )
    n_words = col("n_words")
    tolerance_scale = sqrt(
        greatest(try_divide(lit(_SMOOTHING_WORDS), n_words), lit(1.0))
    )

    def check_rule(rule: QualityRule) -> Column:
        deviation = rule.ratio() - col(f"{rule.name}_high")
        if rule.two_sided:
            deviation = greatest(deviation, col(f"{rule.name}_low") - rule.ratio())
        return when(
            deviation > tolerance_scale * col(f"{rule.name}_tolerance"), rule.name
        )

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    evaluated = join_lookups(
        nested, Lookup.measure(thresholds, GROUP_KEYS)
    ).withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": array_compact(array(*map(check_rule, rules))),
        }
    )
    passes_checks = ~col("base_failed") & (size("failed_rules") == 0)
    return unnest_input_columns(
        evaluated.withColumn("kept", passes_checks),
        "base_failed",
        "failed_rules",
        "kept",
    )


def evaluate_quality(
    stats_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute thresholds from document statistics and apply them to the same documents.

    The input is read twice, and duplicate rows are each counted. Null or empty text fails and does
    not affect the thresholds. Existing columns named like the outputs of :func:`apply_thresholds`
    are overwritten. Empty input returns an empty result.
    """
    thresholds = compute_adaptive_thresholds(sketch_ratios(stats_df, rules), rules)
    return apply_thresholds(stats_df, thresholds, rules)
