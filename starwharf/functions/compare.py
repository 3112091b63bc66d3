"""Null-safe column and row comparisons that treat null as a distinct value."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, nullif, when

from starwharf.functions.text import quoted


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def varies(column: str) -> Column:
    """Aggregate: return whether the group has multiple distinct values, without a distinct count."""
    quoted_name = quoted(column)
    return expr(
        f"count({quoted_name}) > 0 AND (count({quoted_name}) < count(*) OR min({quoted_name}) <> max({quoted_name}))"
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order, or null if there are none."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *names), lit(""))
