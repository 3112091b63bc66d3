"""Join, union and repartitioning helpers that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, inline, isnull, lead, row_number, struct


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, typically an aggregate.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions. It won't split a join that shares its partitioning with an upstream or downstream aggregation,
    so the join's partitioning is isolated from both.
    """
    joined = df.join(_with_opaque_keys(lookup_df, keys), list(keys), how)
    return _with_opaque_keys(joined, keys)


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each row to the version of its key with the latest `since` on or before its `at`.

    Rows that predate all versions match the earliest, and rows with no versions get nulls. `versions` must have
    one row per key and day. Versions become non-overlapping validity ranges, so the join cannot fan out.
    """
    version_window = Window.partitionBy(key).orderBy(since)
    ranges = versions.withColumns(
        {
            "_is_first": row_number().over(version_window) == 1,
            "_until": lead(since).over(version_window),
        }
    )
    ranges = _with_opaque_keys(ranges.withColumnRenamed(key, "_key"), ["_key"])
    started = col("_is_first") | (col(since) <= col(at))
    not_ended = isnull("_until") | (col(at) < col("_until"))
    joined = df.join(ranges, (col(key) == col("_key")) & started & not_ended, "left")
    return joined.drop("_key", "_is_first", "_until")


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that fans out.

    AQE sizes tasks by their input, so it would otherwise coalesce that step into too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _with_opaque_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-project the key columns so the planner cannot trace them to the input's partitioning."""
    return df.select(
        inline(array(struct(*keys))), *(c for c in df.columns if c not in keys)
    )
