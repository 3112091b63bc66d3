"""Forecast monthly units per product from its demand level and catalogue-wide seasonality."""

from collections.abc import Mapping
from datetime import date
from math import log
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, lit, posexplode

from starwharf.functions.dates import month_start, months_apart
from starwharf.models.store import ModelStore
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import materialize

# Exponential decay factor for a product's demand level: each month's weight relative to the following month.
MONTHLY_DECAY = 0.95


def product_demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Forecast each product's units for October, November and December from orders through September.

    Reports the total absolute error over the three holdout months for both the forecast and a naive
    baseline that repeats September's units.
    """
    dataset = Dataset(spark, data_dir)
    cutoff_month = lit(date(year, 9, 1))
    monthly_df = materialize(
        dataset.order_lines()
        .groupBy(
            "productcode",
            months_apart(month_start("orderdate"), cutoff_month).alias("ahead"),
        )
        .agg(F.sum("quantityordered").alias("units"), count("*").alias("lines"))
    )
    forecast_df = forecast_units(
        dataset["src_products"].select("productcode"),
        monthly_df.filter("ahead <= 0"),
        months=3,
    )

    eval_df = forecast_df.join(
        monthly_df.filter("ahead > 0"), ["productcode", "ahead"], "left"
    ).fillna({"units": 0})
    metrics_df = eval_df.selectExpr(
        "sum(abs(forecast_units - units)) AS absolute_error",
        "sum(abs(last_units - units)) AS naive_absolute_error",
    )
    ModelStore(spark, out_dir).report(**metrics_df.first().asDict())
    return forecast_df.select(
        "productcode",
        add_months(cutoff_month, "ahead").alias("forecast_month"),
        col("last_units").alias("september_units"),
        "forecast_units",
    )


def forecast_units(
    products_df: DataFrame, history_df: DataFrame, months: int
) -> DataFrame:
    """Return (productcode, ahead, last_units, forecast_units) for forecast horizons 1 through `months`.

    `history_df` has columns (productcode, ahead, units, lines), where `ahead` is the month offset: 0 for the
    last observed month and negative for earlier ones. Expected units are the product's exponentially
    weighted, deseasonalized level multiplied by the forecast month's seasonal factor.

    The forecast is the median, which minimizes absolute error. Order lines are modeled as Poisson arrivals,
    so the median is zero below log(2) expected lines per month. Above that threshold, it is approximated
    as the mean minus a quarter of an order line.
    """
    seasonality = _seasonal_means(
        dict(history_df.groupBy("ahead").agg(F.sum("lines")).collect())
    )
    first_month = min(seasonality)
    exposure = (
        sum(
            MONTHLY_DECAY**-offset * seasonality[offset]
            for offset in range(first_month, 1)
        )
        or 1
    )
    weight = F.pow(lit(MONTHLY_DECAY), -col("ahead"))
    levels_df = history_df.groupBy("productcode").agg(
        (F.sum(weight * col("units")) / exposure).alias("unit_level"),
        (F.sum(weight * col("lines")) / exposure).alias("line_level"),
        expr("sum(units) FILTER (WHERE ahead = 0) AS last_units"),
    )
    seasonal_factors = posexplode(
        lit([seasonality[(offset - 1) % 12 + 1] for offset in range(1, months + 1)])
    )
    median_expr = f"IF(line_level * season > {log(2)}, unit_level * (season - 0.25 / line_level), 0)"
    return (
        products_df.join(levels_df, "productcode", "left")
        .fillna(0)
        .select("*", seasonal_factors.alias("place", "season"))
        .selectExpr(
            "productcode",
            "place + 1 AS ahead",
            "last_units",
            f"greatest({median_expr}, 0) AS forecast_units",
        )
    )


def _seasonal_means(lines: Mapping[int, int]) -> dict[int, float]:
    """Map each month offset to the mean order line count for its calendar month.

    Covers the first observed month through 12 months ahead. Calendar months outside the observed range
    fall back to the overall mean.
    """
    history_offsets = range(min(lines, default=0), 1)
    overall_mean = fmean(lines.get(month, 0) for month in history_offsets)
    seasonality = {}
    for month in range(history_offsets.start, 13):
        same_month_counts = [
            lines.get(offset, 0)
            for offset in history_offsets
            if (offset - month) % 12 == 0
        ]
        seasonality[month] = (
            fmean(same_month_counts) if same_month_counts else overall_mean
        )
    return seasonality
