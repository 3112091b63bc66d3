"""Table maintenance beyond a plain upsert: soft deletes, monthly backfills and inferred dimension members."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, last_day, lit, when

from starwharf.functions.dates import month_start
from starwharf.operators.upsert import (
    OUTCOME_COLUMN,
    UpsertOutcome,
    upsert_with_outcome,
)
from starwharf.sources.partitioned import PartitionedFolder
from starwharf.sources.table import StoredTable


def sync_snapshot(
    table: StoredTable, snapshot: DataFrame, keys: Sequence[str], snapshot_date: date
) -> None:
    """Atomically apply a full snapshot to a table that has an additional `deleted_on` column.

    Rows in the snapshot are upserted as active. All other rows are soft-deleted: they keep their values,
    and `deleted_on` holds the date of the first snapshot they were missing from.
    """
    active_df = snapshot.withColumn("deleted_on", lit(None).cast("date"))
    merged_df = upsert_with_outcome(table.read(), active_df, keys)
    deleted_on = when(
        col(OUTCOME_COLUMN) == UpsertOutcome.KEPT,
        coalesce("deleted_on", lit(snapshot_date)),
    )
    table.replace(merged_df.withColumn("deleted_on", deleted_on))


def backfill_months(
    table: PartitionedFolder, df: DataFrame, day: str, months: Sequence[date]
) -> None:
    """Overwrite the partitions for `months` with the matching rows of `df`.

    The table must be partitioned by the month of the `day` column. Other partitions are neither read nor written.
    """
    month_starts = [month.replace(day=1) for month in months]
    if month_starts:
        # The range predicate can be pushed down to the source scan, unlike the filter on the derived month.
        in_range = col(day).between(min(month_starts), last_day(lit(max(month_starts))))
        backfill_df = df.filter(in_range & month_start(day).isin(month_starts))
        table.replace_partitions(
            backfill_df.withColumn(table.partition_by, month_start(day)), month_starts
        )


def add_inferred_members(dimension: StoredTable, fact_df: DataFrame, key: str) -> None:
    """Insert a placeholder row with null attributes for each fact key missing from the dimension.

    The dimension must have an `inferred` flag column. Rows are only appended, so no existing member is overwritten.
    """
    fact_keys_df = fact_df.select(key).filter(isnotnull(key)).distinct()
    inferred_df = fact_keys_df.join(dimension.read(), key, "left_anti").withColumn(
        "inferred", lit(True)
    )
    dimension.append(
        dimension.read().limit(0).unionByName(inferred_df, allowMissingColumns=True)
    )
