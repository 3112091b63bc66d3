"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
    year,
)

from starwharf.functions.dates import month_start
from starwharf.functions.money import AMOUNT, line_value
from starwharf.operators.joins import union_all
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import scratch_dir
from starwharf.sources.table import StoredTable

# 2^14 registers give a sketch of at most 16 KiB with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1_000

# Tracking n items bounds each count's error to 4 / n of the row count. Spark tracks at most one million items.
TRACKED_ITEMS_PER_HOT_KEY = 15
MAX_TRACKED_ITEMS = 1_000_000


def _read_lines_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return data.order_lines().join(data["src_products"], "productcode", "left")


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct buyers per product line.

    Stores one HyperLogLog sketch per product line and month, and derives both estimates from the sketches alone.
    """
    sketches_df = (
        _read_lines_with_products(spark, data_dir)
        .groupBy("productline", month_start("orderdate").alias("order_month"))
        .agg(hll_sketch_agg("customernumber", HLL_LG_CONFIG_K).alias("sketch"))
    )
    sketch_table = StoredTable(
        spark, out_dir or scratch_dir(spark, "sketches"), sketches_df.schema
    )
    sketch_table.replace(sketches_df)
    return estimate_trailing_buyers(sketch_table.read(), months=12)


def estimate_trailing_buyers(sketches_df: DataFrame, months: int) -> DataFrame:
    """Estimate distinct buyers for each month that has a sketch, and for the trailing window ending in that month."""
    month_offset = explode(sequence(lit(0), lit(months - 1)))
    return (
        sketches_df.withColumn("months_later", month_offset)
        .groupBy(
            "productline",
            add_months("order_month", "months_later").alias("order_month"),
        )
        .agg(
            F.max(when(col("months_later") == 0, hll_sketch_estimate("sketch"))).alias(
                "buyers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"buyers_{months}_months"
            ),
        )
        .filter("buyers IS NOT NULL")
    )


def approx_line_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of order line value per product line and year."""
    estimates = percentile_approx(
        line_value(), [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        _read_lines_with_products(spark, data_dir)
        .groupBy("productline", year("orderdate").alias("order_year"))
        .agg(
            count("*").alias("line_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
        .select("*", explode("at").alias("percentile_no", "line_value"))
        .select(
            "productline",
            "order_year",
            "percentile_no",
            "line_count",
            col("line_value").cast(AMOUNT),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find products and customers whose estimated share of raw order lines or orders is at least `min_share`."""
    if not TRACKED_ITEMS_PER_HOT_KEY / MAX_TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(
            f"a sketch finds shares from {TRACKED_ITEMS_PER_HOT_KEY / MAX_TRACKED_ITEMS} to 1"
        )
    data = Dataset(spark, data_dir)
    num_tracked = round(TRACKED_ITEMS_PER_HOT_KEY / min_share)

    def find_hot_keys(table_name: str, column: str) -> DataFrame:
        # At most 1 / min_share keys can meet the threshold; double that to allow for estimation error.
        top_k = expr(f"approx_top_k({column}, {int(2 / min_share)}, {num_tracked})")
        return (
            data[table_name]
            .filter(isnotnull(column))
            .agg(top_k.alias("top"), count("*").alias("total_rows"))
            .select(inline("top").alias("value", "estimated_rows"), "total_rows")
            .filter(col("estimated_rows") >= col("total_rows") * min_share)
            .selectExpr(
                f"'{column}' AS column_name",
                "string(value) AS key_text",
                "estimated_rows",
                "total_rows",
            )
        )

    return union_all(
        [
            find_hot_keys("raw_orderdetails", "productcode"),
            find_hot_keys("raw_orders", "customernumber"),
        ]
    )
