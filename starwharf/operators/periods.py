"""Date spines and date range operations.

Data is aggregated to one row per day before any window function runs, so window size is bounded by the
number of days rather than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    sequence,
)


def date_spine(df: DataFrame, day: str) -> DataFrame:
    """Generate one calendar_day row for each date from the minimum to the maximum of a date column."""
    return df.agg(sequence(F.min(day), F.max(day)).alias("days")).select(
        explode("days").alias("calendar_day")
    )


def daily_active_totals(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum the measure columns of the periods active on each calendar_day in `calendar`.

    A period covers [first_day, end_day), and a null end_day means it is open-ended. Its values are added on
    first_day and subtracted on end_day in a running total, so the cost is independent of its length.
    """
    measures = [
        name for name in periods.columns if name not in ("first_day", "end_day")
    ]
    daily_deltas = (
        periods.filter("end_day IS NULL OR end_day > first_day")
        .selectExpr(
            "stack(2, first_day, 1, end_day, -1) AS (calendar_day, _sign)", *measures
        )
        .filter("calendar_day IS NOT NULL")
        .groupBy("calendar_day")
        .agg(
            *(
                expr(f"sum(IF(_sign > 0, {name}, -{name})) AS {name}")
                for name in measures
            )
        )
    )
    window = Window.orderBy("calendar_day")
    running_totals = (
        coalesce(F.sum(name).over(window), lit(0)).alias(name) for name in measures
    )
    return (
        calendar.withColumn("_wanted", lit(True))
        .join(daily_deltas, "calendar_day", "full")
        .select("_wanted", "calendar_day", *running_totals)
        .filter("_wanted")
        .drop("_wanted")
    )


def merge_periods(
    periods: DataFrame, keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Merge each key's periods (first_date, last_date) that are at most `max_gap_days` apart.

    The remaining columns are summed. Merging incrementally gives the same result as merging all at once.
    """
    measures = [
        name
        for name in periods.columns
        if name not in (*keys, "first_date", "last_date")
    ]
    agg_exprs = [
        F.max("last_date").alias("last_date"),
        *(F.sum(name).alias(name) for name in measures),
    ]
    window = Window.partitionBy(*keys).orderBy("first_date")
    previous_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*keys, "first_date")
        .agg(*agg_exprs)
        .withColumn(
            "_after_gap", datediff("first_date", previous_max_end) > max_gap_days
        )
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("first_date").alias("first_date"), *agg_exprs)
        .drop("_run")
    )
