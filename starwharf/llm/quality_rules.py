"""Document filtering with interpretable rejection rules learnt from labels.

Sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995) finds one rule at
a time. The resulting decision list is applied as a single CASE expression.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from starwharf.llm.documents import bounded_sample
from starwharf.llm.text_statistics import (
    measure,
    derive_statistics,
    text_counts,
    training_rows,
)
from starwharf.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_TRAINING_ROWS = 200_000


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a pandas DataFrame or a mapping of names to Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """Rejects the documents that meet all its conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. A document that matches no rule is accepted."""

    rules: tuple[Rule, ...]

    def first_match(self, counts: Column) -> Column:
        """Return the text of the first rule that rejects a document with these counts, or null if none does."""
        features = derive_statistics(counts)
        empty_case = when(lit(False), lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.covers(features), str(rule)),
            self.rules,
            empty_case,
        )

    def keeps(self, counts: Column) -> Column:
        return ~fails_base_rules(counts) & self.first_match(counts).isNull()


def fails_base_rules(counts: Column) -> Column:
    """Check whether a text is too short or too repetitive, regardless of the labels."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def learn_rules(
    training_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn rules from a sample of at most `max_rows` (doc_id, counts, quality) rows that pass the base rules.

    Each rule is grown on two thirds of the uncovered rows and pruned on the rest. Learning stops at the
    first rule whose precision is not significantly above 50%, so random labels produce no rules.
    """
    counts = col("counts")
    sample_df = bounded_sample(
        training_df.where(~fails_base_rules(counts)), max_rows, "doc_id", "counts"
    )
    feature_cols = [
        value.alias(name) for name, value in derive_statistics(counts).items()
    ]
    examples = (
        sample_df.select(*feature_cols, (col("quality") == 0).alias("poor"))
        .toArrow()
        .to_pandas()
    )
    rules = []
    while conditions := _grow_rule(examples[examples.index % 3 > 0]):
        pruning_set = examples[examples.index % 3 == 0]
        rule = _prune_rule(conditions, pruning_set)
        if _margin(rule, pruning_set) < 0 or not _is_significant(rule, examples):
            break
        rules.append(rule)
        examples = examples[~rule.covers(examples)]
    return DecisionList(tuple(rules))


def judge_by_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return doc_id, five counts, base_failed, kept and the first matching learnt `rule`, if any, for every row.

    The result depends only on the text, so duplicate rows and null ids are evaluated normally. Null and
    empty texts fail the base rules. Without usable labels, only the base rules apply. Long texts are not
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    counts_df = materialize(measure(docs))
    counts = col("counts")
    rules = learn_rules(training_rows(counts_df, labels), max_rows)
    return counts_df.select(
        "doc_id",
        *(
            f"counts.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        fails_base_rules(counts).alias("base_failed"),
        rules.keeps(counts).alias("kept"),
        rules.first_match(counts).alias("rule"),
    )


def keep_by_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Filter to the rows that `judge_by_rules` accepts, preserving all columns. No text is shuffled."""
    rules = learn_rules(materialize(training_rows(measure(docs), labels)), max_rows)
    return docs.where(rules.keeps(text_counts(docs.sparkSession)))


def _grow_rule(examples: pd.DataFrame) -> list[Condition]:
    """Greedily add the highest-gain condition until no good rows are covered or no split has positive gain."""
    conditions = []
    while examples["poor"].any() and not examples["poor"].all():
        splits = [
            split
            for name in examples.columns.drop("poor")
            for split in _find_best_splits(examples, name)
        ]
        gain, condition = max(splits, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        examples = examples[condition.holds(examples)]
    return conditions


def _find_best_splits(
    examples: pd.DataFrame, statistic: str
) -> list[tuple[float, Condition]]:
    """Return the best lower-bound and upper-bound conditions on a statistic, each with its information gain."""
    order = np.argsort(examples[statistic].to_numpy())
    values = examples[statistic].to_numpy()[order]
    cum_poor = np.cumsum(examples["poor"].to_numpy()[order])
    candidates = np.flatnonzero(np.diff(values))
    if not len(candidates):
        return []
    total_poor, splits = cum_poor[-1], []
    sides = {
        True: (total_poor - cum_poor[candidates], len(values) - candidates - 1),
        False: (cum_poor[candidates], candidates + 1),
    }
    for above, (n_poor, n_covered) in sides.items():
        gains = n_poor * np.log2(
            np.maximum(n_poor, 1) * len(values) / (n_covered * total_poor)
        )
        best = candidates[gains.argmax()]
        splits.append(
            (
                gains.max(),
                Condition(
                    statistic, above, _round_between(*values[best : best + 2].tolist())
                ),
            )
        )
    return splits


def _round_between(low: float, high: float) -> float:
    """Pick a threshold with few significant digits in the middle half of the interval from `low` to `high`."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(conditions: list[Condition], pruning_set: pd.DataFrame) -> Rule:
    """Keep the prefix of `conditions` with the highest margin on the pruning set. Ties go to the shortest."""
    candidates = (
        Rule(tuple(conditions[:count])) for count in range(1, len(conditions) + 1)
    )
    return max(candidates, key=lambda rule: _margin(rule, pruning_set))


def _margin(rule: Rule, examples: pd.DataFrame) -> int:
    """Return the number of poor rows the rule covers minus the number of good rows it covers."""
    covered_labels = examples["poor"][rule.covers(examples)]
    return 2 * covered_labels.sum() - len(covered_labels)


def _is_significant(rule: Rule, examples: pd.DataFrame) -> bool:
    """Check whether the rule's margin is significantly above chance. Longer rules need more evidence."""
    return _margin(rule, examples) >= 2 * np.sqrt(
        len(rule.conditions) * rule.covers(examples).sum()
    )
