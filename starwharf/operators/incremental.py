"""Filter incremental loads by a high-water mark and advance the watermark."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

Watermark = str | date | None


class KeyWatermark(NamedTuple):
    """A watermark on a monotonically increasing key. Selects rows whose key is greater than `after`."""

    key: str
    after: int


class LoadWindow(NamedTuple):
    """The range (`after`, `until`] of an incremental load column. None leaves that side unbounded.

    `late` also includes late-arriving rows, which are dated on or before `after`.
    """

    column: str
    after: Watermark = None
    until: Watermark = None
    late: KeyWatermark | None = None


def filter_increment(df: DataFrame, window: LoadWindow | None) -> DataFrame:
    """Return the rows in the load window. Bounds are cast to the column's type to allow predicate pushdown."""
    if window is None:
        return df
    value = col(window.column)
    lower_bound = _cast_to_column_type(window.after, df, window.column)
    in_window = lit(True) if window.after is None else value > lower_bound
    if window.until is not None:
        in_window &= value <= _cast_to_column_type(window.until, df, window.column)
    if window.late and window.after is not None:
        in_window |= (col(window.late.key) > window.late.after) & (value <= lower_bound)
    return df.filter(in_window)


def filter_child_increment(
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    date_column: str,
    window: LoadWindow | None,
) -> DataFrame:
    """Return child rows whose parent is in the load window, with the parent's date as the last column."""
    joined = child_df.join(
        filter_increment(parent_df, window).select(join_key, date_column), join_key
    )
    return joined.select(*child_df.columns, date_column)


def next_watermark(batch: DataFrame, column: str, previous: Watermark) -> Column:
    """Build an aggregate for the greater of the batch maximum and the previous watermark, as a string."""
    return greatest(F.max(column), _cast_to_column_type(previous, batch, column)).cast(
        "string"
    )


def _cast_to_column_type(value: Watermark, df: DataFrame, column: str) -> Column:
    return lit(value).cast(df.select(column).schema[0].dataType)
