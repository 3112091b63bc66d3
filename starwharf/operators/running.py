"""Row numbers and running aggregates over a whole table, or over groups of any size.

A regular window processes each group in a single task. Here rows are range-partitioned into blocks of similar
size, each block is processed independently, and only one summary row per block is passed to later blocks.
Spark resamples the range boundaries on every evaluation, so the blocks are materialized to keep them stable.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    spark_partition_id,
    struct,
)

from starwharf.operators.joins import lookup_join
from starwharf.sources.scratch import materialize, scratch_dir

SortOrder = Sequence[Column | str]


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_column: str, path: str | None = None
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, which should be unique to avoid skewed partitions.

    Rows are written to `path` (scratch storage by default) as Parquet files whose names follow the sort order.
    A row's number is its position within its file plus the row count of all preceding files.
    """
    spark = df.sparkSession
    path = path or scratch_dir(spark, "sorted")
    df.orderBy(*order_by).write.option("maxRecordsPerFile", 0).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored = stored.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    offset_window = _preceding_rows_frame(
        Window.orderBy(expr("int(split_part(_file, '-', 2))"))
    )
    offsets = (
        stored.groupBy("_file")
        .count()
        .select("_file", F.sum("count").over(offset_window).alias("_offset"))
    )
    row_number = expr("coalesce(_offset, 0) + _index + 1")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    return stored.join(broadcast(offsets), "_file").select(
        row_number.alias(output_column), *df.columns
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: SortOrder,
    group_by: Sequence[str] = (),
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add named running sums and maxima over the preceding rows in each group.

    The current row is excluded, so a group's first row has sums of 0 and null maxima. `order_by` must
    be unique within a group.
    """
    sums, maxima = sums or {}, maxima or {}
    inputs = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in inputs}
    partitioned = df.repartitionByRange(*group_by, *order_by)
    blocks = materialize(partitioned.withColumn("_block", spark_partition_id()))

    local_window = _preceding_rows_frame(
        Window.partitionBy("_block", *group_by).orderBy(*order_by)
    )
    local_aggs = blocks.withColumns(
        {
            name: func(inputs[name]).over(local_window)
            for name, func in agg_funcs.items()
        }
    )

    prefix_window = _preceding_rows_frame(
        Window.partitionBy(*group_by).orderBy("_block")
    )
    join_key = struct("_block", *group_by)
    prefix_aggs = (
        blocks.groupBy("_block", *group_by)
        .agg(*(func(inputs[name]).alias(name) for name, func in agg_funcs.items()))
        .select(
            join_key.alias("_group"),
            count("*").over(prefix_window).alias("_earlier_blocks"),
            struct(
                *(
                    func(name).over(prefix_window).alias(name)
                    for name, func in agg_funcs.items()
                )
            ).alias("_carry"),
        )
        .filter("_earlier_blocks > 0")
    )
    # Safe to broadcast: at most one group spans each block boundary, so there are fewer rows than shuffle partitions.
    joined = local_aggs.join(broadcast(prefix_aggs), join_key == col("_group"), "left")
    return joined.select(
        *df.columns,
        *(
            expr(f"coalesce({name}, 0) + coalesce(_carry.{name}, 0) AS {name}")
            for name in sums
        ),
        *(expr(f"greatest({name}, _carry.{name}) AS {name}") for name in maxima),
    )


def cumulative_distribution(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return each group's distinct values with the counts needed for exact medians, quantiles and ranks.

    `value_rows` is the value's frequency, `rows_below` counts smaller values and `group_rows` is the group size.
    """
    counts = df.groupBy(*group_by, column).agg(count("*").alias("value_rows"))
    ranked = with_running_aggregates(
        counts, [column], group_by, sums={"rows_below": "value_rows"}
    )
    group_sizes = ranked.groupBy(*group_by).agg(F.sum("value_rows").alias("group_rows"))
    return lookup_join(ranked, group_sizes, group_by, "inner")


def exact_medians(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return each group's `group_rows` and exact `median`: the middle value, or the mean of the middle two."""
    is_middle = (
        "2 * rows_below <= group_rows AND 2 * (rows_below + value_rows) >= group_rows"
    )
    middle_values = cumulative_distribution(df, group_by, column).filter(is_middle)
    return middle_values.groupBy(*group_by).agg(
        F.max("group_rows").alias("group_rows"), avg(column).alias("median")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
