"""Change detection: duplicate key conflicts, table reconciliation, snapshot diffs and SCD Type 2 history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from starwharf.functions.compare import concat_matching_names, varies
from starwharf.operators.cleaning import drop_null_keys
from starwharf.sources.scratch import materialize


def key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicated non-null key with its row_count, version_count and differing_columns."""
    versions = (
        drop_null_keys(df, keys).groupBy(df.columns).agg(count("*").alias("_copies"))
    )
    differing_cols = concat_matching_names(
        {name: varies(name) for name in df.columns if name not in keys}
    )
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
            differing_cols.alias("differing_columns"),
        )
        .filter("row_count > 1")
    )


def reconcile(
    source: DataFrame, target: DataFrame, keys: Sequence[str], is_due: Column
) -> DataFrame:
    """Return the keys where `target` does not match `source`, with verdict, copy_rows and differing_columns.

    The verdict is "missing" if a source row satisfies `is_due` but is not in the target, "deleted" if the key
    exists only in the target, and "differs" if any target row for the key differs from the source row. The
    target is first aggregated to one row per key, so its duplicates never reach the join.
    """
    value_cols = [name for name in source.columns if name not in keys]
    target_summary = (
        drop_null_keys(target, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("copy_rows"),
            struct(*(F.min(name).alias(name) for name in value_cols)).alias("least"),
            struct(*(varies(name).alias(name) for name in value_cols)).alias("varies"),
        )
    )
    source_rows = source.select(
        *keys, struct(*value_cols).alias("original"), is_due.alias("is_due")
    )
    differing_cols = concat_matching_names(
        {
            name: expr(f"varies.{name} OR NOT least.{name} <=> original.{name}")
            for name in value_cols
        }
    )
    verdict = (
        when(isnull("original"), "deleted")
        .when(isnull("copy_rows") & col("is_due"), "missing")
        .when(isnotnull("differing_columns"), "differs")
    )
    return (
        source_rows.join(target_summary, list(keys), "full")
        .withColumn(
            "differing_columns",
            when(isnotnull("original") & isnotnull("copy_rows"), differing_cols),
        )
        .select(*keys, verdict.alias("verdict"), "copy_rows", "differing_columns")
        .filter("verdict IS NOT NULL")
        .fillna({"copy_rows": 0})
    )


def snapshot_changes(
    snapshots: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full snapshots, dated by the later snapshot.

    `snapshots` has one row per key and date, so each key's window partition has at most one row per day. All
    snapshots are compared in a single shuffle, regardless of how many there are.
    """
    value_cols = [name for name in snapshots.columns if name not in (*keys, date_col)]
    rows = materialize(
        snapshots.select(
            *keys, col(date_col).alias("day"), struct(*value_cols).alias("row")
        )
    )
    date_window = Window.orderBy("day")
    key_window = Window.partitionBy(*keys).orderBy("day")
    dates = rows.select("day").distinct()
    dates = dates.withColumns(
        {"before": lag("day").over(date_window), "after": lead("day").over(date_window)}
    )
    adjacent_cols = {
        "seen_before": lag("day").over(key_window),
        "seen_after": lead("day").over(key_window),
        "old": lag("row").over(key_window),
    }
    # Safe to broadcast: `dates` has at most one row per calendar day.
    with_adjacent = rows.withColumns(adjacent_cols).join(broadcast(dates), "day")

    def build_event(condition: str, day_col: str, kind: str) -> Column:
        return when(
            expr(condition),
            struct(col(day_col).alias(date_col), lit(kind).alias("change_type")),
        )

    differing_cols = concat_matching_names(
        {name: expr(f"NOT old.{name} <=> row.{name}") for name in value_cols}
    )
    events = array(
        build_event("NOT seen_before <=> before", "day", "insert"),
        build_event("seen_before = before AND NOT old <=> row", "day", "update"),
        build_event("NOT seen_after <=> after", "after", "delete"),
    )
    change_feed = with_adjacent.select(
        *keys, "old", "row", inline(array_compact(events))
    )
    changed_columns = when(col("change_type") == "update", differing_cols).alias(
        "changed_columns"
    )
    return change_feed.select(date_col, *keys, "change_type", changed_columns)


def extend_history(
    history: DataFrame, snapshot: DataFrame, keys: Sequence[str], day: date
) -> DataFrame:
    """Merge a snapshot into an SCD Type 2 history (keys, version_no, valid_from, valid_to, seen_on, tracked columns).

    The snapshot has one row per key, and all its non-key columns are tracked. Keys that are absent from it or
    already recorded for `day` are unchanged. Each version stores its snapshot dates in `seen_on`, so a
    late-arriving snapshot can split it, and the history does not depend on arrival order.
    """
    tracked = struct(*(name for name in snapshot.columns if name not in keys)).alias(
        "tracked"
    )
    split_dates = array(
        F.filter("seen_on", lambda d: d <= day), F.filter("seen_on", lambda d: d > day)
    )
    existing = history.select(
        *keys, tracked, explode(split_dates).alias("days"), lit(False).alias("is_new")
    )
    periods = existing.filter("size(days) > 0").union(
        snapshot.select(*keys, tracked, array(lit(day)), lit(True))
    )

    key_window = Window.partitionBy(*keys).orderBy(col("days")[0], "is_new")
    is_duplicate = col("is_new") & lag(array_max("days")).over(key_window).eqNullSafe(
        day
    )
    is_version_start = ~col("tracked").eqNullSafe(lag("tracked").over(key_window))
    return (
        periods.withColumn("is_resent", is_duplicate)
        .filter("NOT is_resent")
        .withColumn("starts", is_version_start)
        .withColumn("version_no", count_if("starts").over(key_window))
        .groupBy(*keys, "version_no", "tracked")
        .agg(sort_array(flatten(collect_list("days"))).alias("seen_on"))
        .withColumn("valid_from", col("seen_on")[0])
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy(*keys).orderBy("version_no")),
        )
        .select("*", "tracked.*")
        .select(history.columns)
    )
