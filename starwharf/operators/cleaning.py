"""Null key filtering and deduplication to one whole row per key.

Deduplication uses an aggregate rather than a window, so partial aggregation reduces each key to one row
per task before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starwharf.functions.compare import any_null
from starwharf.functions.text import quoted


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(~any_null(keys))


def project(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select `columns` in the given order and apply any `renames`."""
    return df.select(*map(quoted, columns)).withColumnsRenamed(dict(renames or {}))


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` and then the other columns, ascending with nulls last.

    All columns act as tie-breakers, so the result does not depend on the order or partitioning of the input.
    """
    return _deduplicate_by_key(df, keys, order_by, "min")


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row per key, using the same ordering as `keep_first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, "max")


def clean_and_deduplicate(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Drop rows with null keys, select `columns`, and keep the first row per key ordered by those columns."""
    return keep_first_per_key(project(drop_null_keys(df, keys), columns), keys)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [
        quoted(name)
        for name in dict.fromkeys([*order_by, *df.columns])
        if name not in keys
    ]
    if not value_cols:
        return df.distinct()
    sort_fields = ", ".join(
        f"{name} IS NULL AS _null_{index}, {name}"
        for index, name in enumerate(value_cols)
    )
    deduplicated = df.groupBy(*map(quoted, keys)).agg(
        expr(f"{agg_func}(struct({sort_fields})) AS _row")
    )
    return deduplicated.select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )
