"""A left join that also deduplicates and sorts by key in a single shuffle.

Deduplicating, joining and sorting separately would each shuffle all rows, the last time including the joined
columns. Instead, both inputs are range-partitioned together and a window function collects each row's matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    inline_outer,
    lit,
    struct,
    when,
)

from starwharf.functions.text import quoted
from starwharf.operators.cleaning import drop_null_keys, keep_first_per_key
from starwharf.session import create_small_df

HOT_KEY_ROWS = 200_000


def ordered_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], dedup_by: Sequence[str] = ()
) -> DataFrame:
    """Left join `rows` to a table with few rows per key, partitioning and sorting the result by the first key.

    The inputs must share only the join keys. If `dedup_by` is given, `keep_first_per_key` deduplicates `table`
    by the keys, and `rows` by the keys plus those columns. Hot keys are salted to spread them across tasks.
    """
    lookup_df = drop_null_keys(table, keys).withColumn("_is_match", lit(True))
    combined = rows.unionByName(lookup_df, allowMissingColumns=True)

    def deduplicate(df: DataFrame, leading_keys: Sequence[str]) -> DataFrame:
        return (
            keep_first_per_key(df, [*leading_keys, *keys[1:], *dedup_by, "_is_match"])
            if dedup_by
            else df
        )

    first_key = col(quoted(keys[0]))
    partition_keys = [keys[0]]
    salt_counts = combined.groupBy(first_key.alias("_hot")).agg(
        ceil(count("*") / HOT_KEY_ROWS).alias("_lanes")
    )
    if hot_keys := salt_counts.filter("_lanes > 1").collect():
        hot_keys_df = broadcast(
            create_small_df(rows.sparkSession, hot_keys, salt_counts.schema)
        )
        flagged = combined.join(
            hot_keys_df, first_key.eqNullSafe(col("_hot")), "left"
        ).drop("_hot")
        salted = _salted_join(
            deduplicate(flagged.filter("_lanes IS NOT NULL"), partition_keys)
        )
        combined = (
            flagged.filter("_lanes IS NULL")
            .unionByName(salted, allowMissingColumns=True)
            .drop("_lanes")
        )
        partition_keys.append("_lane")
    combined = deduplicate(
        combined.repartitionByRange(*map(quoted, partition_keys)), partition_keys
    )

    lookup_values = struct(
        *(quoted(name) for name in table.columns if name not in keys)
    )
    key_window = Window.partitionBy(*map(quoted, [*partition_keys, *keys[1:]]))
    joined = combined.withColumn(
        "_matches", collect_list(when(col("_is_match"), lookup_values)).over(key_window)
    )
    return joined.filter("_is_match IS NULL").select(
        *map(quoted, rows.columns), inline_outer("_matches")
    )


def _salted_join(skewed_df: DataFrame) -> DataFrame:
    """Assign each left row to one salt bucket of its key, and replicate each lookup row to all of them."""
    salt = f"pmod(xxhash64({', '.join(map(quoted, skewed_df.columns))}), _lanes)"
    return skewed_df.selectExpr(
        "*", f"explode(IF(_is_match, sequence(0L, _lanes - 1), array({salt}))) AS _lane"
    )
