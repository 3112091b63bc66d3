"""Reports on customer purchasing behavior. Orders are included regardless of status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    expr,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

from starwharf.functions.dates import month_start, months_apart
from starwharf.functions.money import AMOUNT, sum_or_zero
from starwharf.operators.periods import date_spine, daily_active_totals
from starwharf.operators.running import cumulative_distribution
from starwharf.plans import sql_parts as sql
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import materialize


def get_customer_activity(data: Dataset) -> DataFrame:
    """Return recency_days, order_count and revenue for each customer with orders.

    Recency is relative to the latest order date in the dataset.
    """
    max_date = data["src_orders"].agg(F.max("orderdate")).scalar()
    return (
        data.valued_orders()
        .groupBy("customernumber")
        .agg(
            F.max("orderdate").alias("last"),
            count("*").alias("order_count"),
            sum_or_zero("amount").alias("revenue"),
        )
        .select(
            "customernumber",
            datediff(max_date, "last").alias("recency_days"),
            "order_count",
            "revenue",
        )
    )


CUSTOMER_ACTIVITY_SQL = f"""
    SELECT customernumber, (SELECT max(orderdate) FROM src_orders) - max(orderdate) AS recency_days,
           count(*) AS order_count, coalesce(sum(amount), 0) AS revenue
    FROM {sql.ORDERS_WITH_AMOUNT} GROUP BY customernumber
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5, based on the fraction of customers ranked strictly lower.

    The few exact quintile cutoffs are collected to the driver first, so scoring the customers needs no
    additional shuffle.
    """
    customers_df = materialize(get_customer_activity(Dataset(spark, data_dir)))
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("revenue"),
    }
    measures_df = customers_df.select(
        *(value.cast(AMOUNT).alias(name) for name, value in measures.items())
    )
    cutoffs = (
        cumulative_distribution(
            measures_df.unpivot([], None, "measure", "value"), ["measure"], "value"
        )
        .groupBy("measure", expr("int(1 + 5 * rows_below DIV group_rows) AS score"))
        .agg(F.min("value").alias("begins_at"))
        .collect()
    )

    def build_score(name: str) -> Column:
        scores = [
            when(measures[name] >= row.begins_at, row.score)
            for row in cutoffs
            if row.measure == name
        ]
        return array_max(array(lit(1), *scores))

    return customers_df.withColumns({name: build_score(name) for name in measures})


CUSTOMER_RFM_SCORES_SQL = f"""
    SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
           1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
           1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS spend_score
    FROM ({CUSTOMER_ACTIVITY_SQL})
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each first-order cohort, through the latest month in the dataset."""
    orders_df = Dataset(spark, data_dir)["src_orders"]
    latest_month = orders_df.agg(month_start(F.max("orderdate"))).scalar()
    cohorts_df = (
        orders_df.select("customernumber", month_start("orderdate").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customernumber"))
        )
        .groupBy(
            "cohort_month", months_apart("month", "cohort_month").alias("months_since")
        )
        .count()
        .groupBy("cohort_month")
        .agg(
            map_from_entries(collect_list(struct("months_since", "count"))).alias(
                "active"
            )
        )
        .withColumn("age", months_apart(latest_month, "cohort_month"))
    )
    return cohorts_df.selectExpr(
        "*", "explode(sequence(0, age)) AS months_since"
    ).selectExpr(
        "cohort_month",
        "months_since",
        "active[0] AS cohort_size",
        "coalesce(try_element_at(active, months_since), 0) AS active_customers",
        "active_customers / cohort_size AS retention",
    )


COHORT_RETENTION_SQL = """
    WITH visits AS (
        SELECT customernumber, date_trunc('month', orderdate)::date AS month,
               min(month) OVER (PARTITION BY customernumber) AS cohort_month
        FROM src_orders),
    grid AS (
        SELECT cohort_month, unnest(range(1 + date_diff('month', cohort_month, (SELECT max(month) FROM visits))))
                   AS months_since,
               count(DISTINCT customernumber) AS cohort_size
        FROM visits GROUP BY 1)
    SELECT g.*, count(DISTINCT customernumber) AS active_customers, active_customers / cohort_size AS retention
    FROM grid g LEFT JOIN visits v
         ON v.cohort_month = g.cohort_month AND date_diff('month', v.cohort_month, month) = months_since
    GROUP BY 1, 2, 3
"""


def rolling_active_customers(
    spark: SparkSession, data_dir: str, window_days: Sequence[int] = (30, 90)
) -> DataFrame:
    """Return exact daily counts of new customers and of active customers in each trailing window.

    Each order starts an activity interval that ends when the window expires or the customer orders again.
    A customer's intervals never overlap, so counting them gives the distinct customer count without
    exploding orders into one row per day.
    """
    orders_df = Dataset(spark, data_dir)["src_orders"]
    window = Window.partitionBy("customernumber").orderBy("orderdate")
    df = (
        orders_df.select("customernumber", "orderdate")
        .distinct()
        .withColumns(
            {
                "next_visit": lead("orderdate").over(window),
                "visit_no": row_number().over(window),
            }
        )
    )
    ends = {
        f"active_{days}": least(date_add("orderdate", days), "next_visit")
        for days in window_days
    }
    ends["new_customers"] = expr("date_add(orderdate, IF(visit_no = 1, 1, 0))")

    def to_interval(metric: str) -> Column:
        indicators = (lit(int(name == metric)).alias(name) for name in ends)
        return struct(
            col("orderdate").alias("first_day"),
            ends[metric].alias("end_day"),
            *indicators,
        )

    return daily_active_totals(
        df.select(inline(array(*map(to_interval, ends)))),
        date_spine(orders_df, "orderdate"),
    )


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
    SELECT calendar_day, count(DISTINCT customernumber) FILTER (calendar_day - orderdate < 30) AS active_30,
           count(DISTINCT customernumber) AS active_90,
           count(DISTINCT customernumber) FILTER (first_order = calendar_day) AS new_customers
    FROM {sql.ORDER_DATE_SPINE}
    LEFT JOIN (SELECT *, min(orderdate) OVER (PARTITION BY customernumber) AS first_order FROM src_orders)
         ON orderdate BETWEEN calendar_day - 89 AND calendar_day
    GROUP BY calendar_day
"""
