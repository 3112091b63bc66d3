"""Key range predicates that let a Parquet scan skip row groups that cannot contain a batch's keys.

When keys increase over time, a batch overlaps the most recent row groups, plus a few older ones because of
late-arriving rows. Integer keys are therefore covered by multiple ranges; other key types use a single range.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import IntegralType

from starwharf.functions.text import quoted

MAX_RANGES = 16
# Keys are bucketed by this many leading significant bits. The full 64-bit range has under 60,000 buckets.
_CELL_BITS = 10


def key_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that matches a superset of the values of `column` in `df`, including any nulls."""
    return key_range_filter_from_summary(
        column, df.agg(key_summary(df, column)).first()[0]
    )


def key_summary(df: DataFrame, column: str) -> Column:
    """Build a bounded-size aggregate for `key_range_filter_from_summary` that can be computed during a write."""
    key, buckets = quoted(column), "array()"
    if isinstance(df.schema[column].dataType, IntegralType):
        low_bits_mask = f"shiftleft(1L, greatest(length(bin(greatest({key}, ~{key}))) - {_CELL_BITS}, 0)) - 1"
        buckets = f"collect_set(IF({key} IS NULL, NULL, ({key} & ~({low_bits_mask}), {key} | ({low_bits_mask}))))"
    return expr(f"struct(min({key}), max({key}), bool_or({key} IS NULL), {buckets})")


def key_range_filter_from_summary(column: str, summary: Row) -> Column:
    """Build the `key_range_filter` predicate: the range from minimum to maximum key, minus the widest gaps."""
    min_key, max_key, has_nulls, buckets = summary
    gaps = [
        (end, start)
        for (_, end), (start, _) in pairwise(sorted(buckets))
        if end + 1 < start
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    key = quoted(column)
    outside_gaps = " AND ".join(
        f"({key} <= {end} OR {key} >= {start})" for end, start in widest_gaps
    )
    in_range = col(key).between(min_key, max_key) & expr(outside_gaps or "true")
    return in_range | isnull(key) if has_nulls else in_range
