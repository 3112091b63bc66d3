"""Accounts receivable reports. Payments have no order reference, so they apply to the oldest unpaid orders (FIFO)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    when,
)

from starwharf.functions.money import amount, sum_or_zero
from starwharf.operators.allocation import allocate_in_order
from starwharf.operators.periods import merge_periods
from starwharf.plans import sql_parts as sql
from starwharf.sales import VOIDED
from starwharf.schema import MONEY
from starwharf.sources.dataset import SOURCE_DATE, Dataset

AGING_BUCKETS = {
    "open_0_30": "age <= 30",
    "open_31_60": "age BETWEEN 31 AND 60",
    "open_61_90": "age BETWEEN 61 AND 90",
    "open_over_90": "age > 90",
}

_BILLED_ORDERS = (
    f"(FROM {sql.ORDERS_WITH_AMOUNT} WHERE status <> '{VOIDED}' AND amount IS NOT NULL)"
)


def get_billed_orders(dataset: Dataset) -> DataFrame:
    """Return non-voided orders that have order lines, with their `amount`."""
    return dataset.valued_orders().filter(
        (col("status") != VOIDED) & isnotnull("amount")
    )


def credit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which a customer's balance exceeded the credit limit, with its peak balance.

    Orders and payments are netted by day first, limiting each customer's window partition to one row per day.
    """
    dataset = Dataset(spark, data_dir)
    charges = get_billed_orders(dataset).selectExpr(
        "customernumber", "orderdate AS day", "amount"
    )
    payments = dataset["src_payments"].selectExpr(
        "customernumber", "paymentdate AS day", "-amount AS amount"
    )
    credit_limits = (
        dataset["src_customers"]
        .select("customernumber", "creditlimit")
        .filter("creditlimit IS NOT NULL")
    )
    customer_window = Window.partitionBy("customernumber").orderBy("day")
    return (
        charges.unionByName(payments)
        .groupBy("customernumber", "day")
        .agg(F.sum("amount").alias("net"))
        .join(credit_limits, "customernumber")
        .withColumns(
            {
                "balance": F.sum("net").over(customer_window),
                "next_day": lead("day").over(customer_window),
            }
        )
        .withColumn(
            "days_within_limit",
            count_if(expr("balance <= creditlimit")).over(customer_window),
        )
        .filter("balance > creditlimit")
        .groupBy("customernumber", "days_within_limit")
        .agg(
            F.min("day").alias("start_date"),
            max_by("next_day", "day").alias("cleared_date"),
            amount(F.max("balance")).alias("peak_balance"),
            F.max("creditlimit").alias("creditlimit"),
        )
        .drop("days_within_limit")
    )


CREDIT_LIMIT_BREACHES_SQL = f"""
    WITH balances AS (
        SELECT DISTINCT customernumber, day, creditlimit,
               sum(amount) OVER (PARTITION BY customernumber ORDER BY day) AS balance
        FROM (SELECT customernumber, orderdate AS day, amount FROM {_BILLED_ORDERS}
              UNION ALL SELECT customernumber, paymentdate, -amount FROM src_payments)
        JOIN src_customers USING (customernumber))
    SELECT b.customernumber, min(b.day) AS start_date, c.day AS cleared_date, max(b.balance) AS peak_balance,
           b.creditlimit
    FROM balances b ASOF LEFT JOIN (FROM balances WHERE balance <= creditlimit) c
         ON c.customernumber = b.customernumber AND b.day < c.day
    WHERE b.balance > b.creditlimit GROUP BY ALL
"""


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments to orders, oldest first. Any unallocated remainder has a null order number."""
    dataset = Dataset(spark, data_dir)
    payments = dataset["src_payments"].selectExpr(
        "customernumber", "struct(paymentdate, checknumber) AS item", "amount"
    )
    orders = get_billed_orders(dataset).selectExpr(
        "customernumber", "struct(orderdate, ordernumber) AS item", "amount"
    )
    allocations = allocate_in_order(
        payments.filter("amount > 0"), orders.filter("amount > 0"), ["customernumber"]
    )
    return allocations.select(
        "customernumber",
        "supply.checknumber",
        "demand.ordernumber",
        col("allocated").cast(MONEY),
        datediff("supply.paymentdate", "demand.orderdate").alias("days_to_pay"),
    )


PAYMENT_ALLOCATION_SQL = f"""
    WITH p AS (
        SELECT *, sum(amount) OVER (PARTITION BY customernumber ORDER BY paymentdate, checknumber) AS upto
        FROM src_payments WHERE amount > 0),
    o AS (
        SELECT *, sum(amount) OVER (PARTITION BY customernumber ORDER BY orderdate, ordernumber) AS upto
        FROM {_BILLED_ORDERS} WHERE amount > 0)
    SELECT * FROM (
        SELECT customernumber, checknumber, ordernumber,
               least(p.upto, o.upto) - greatest(p.upto - p.amount, o.upto - o.amount) AS allocated,
               paymentdate - orderdate AS days_to_pay
        FROM p JOIN o USING (customernumber)
        UNION ALL
        SELECT customernumber, checknumber, NULL, least(amount, upto - coalesce(owed, 0)), NULL
        FROM p LEFT JOIN (SELECT customernumber, sum(amount) AS owed FROM o GROUP BY ALL) USING (customernumber))
    WHERE allocated > 0
"""


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of_date: date = SOURCE_DATE
) -> DataFrame:
    """Return each customer's outstanding balance on `as_of_date`, bucketed by unpaid order age in days.

    Same-day orders have the same age, so they are pre-aggregated to one row per customer and day before windowing.
    """
    dataset = Dataset(spark, data_dir)
    daily_charges = (
        get_billed_orders(dataset)
        .filter((col("amount") > 0) & (col("orderdate") <= as_of_date))
        .groupBy("customernumber", "orderdate")
        .agg(F.sum("amount").alias("owed"))
    )
    payments = dataset["src_payments"].filter(col("paymentdate") <= as_of_date)
    payment_totals = payments.groupBy("customernumber").agg(
        F.sum("amount").alias("credit")
    )
    cumulative_charges = F.sum("owed").over(
        Window.partitionBy("customernumber").orderBy("orderdate")
    )
    return (
        daily_charges.join(payment_totals, "customernumber", "left")
        .withColumn(
            "unpaid", least("owed", cumulative_charges - greatest("credit", lit(0)))
        )
        .filter("unpaid > 0")
        .withColumn("age", datediff(lit(as_of_date), "orderdate"))
        .groupBy("customernumber")
        .agg(
            sum_or_zero("unpaid").alias("open_total"),
            *(
                sum_or_zero(when(expr(cond), col("unpaid"))).alias(name)
                for name, cond in AGING_BUCKETS.items()
            ),
            F.min("orderdate").alias("oldest_open_date"),
        )
    )


RECEIVABLES_AGING_SQL = f"""
    SELECT customernumber, sum(unpaid) AS open_total,
           {', '.join(f'sum(if({cond}, unpaid, 0)) AS {name}' for name, cond in AGING_BUCKETS.items())},
           min(orderdate) AS oldest_open_date
    FROM (SELECT customernumber, orderdate, DATE '{SOURCE_DATE}' - orderdate AS age,
                 least(amount, sum(amount) OVER (PARTITION BY customernumber ORDER BY orderdate, ordernumber)
                               - greatest(credit, 0)) AS unpaid
          FROM {_BILLED_ORDERS}
          LEFT JOIN (SELECT customernumber, sum(amount) AS credit FROM src_payments
                     WHERE paymentdate <= '{SOURCE_DATE}' GROUP BY ALL) USING (customernumber)
          WHERE amount > 0 AND orderdate <= '{SOURCE_DATE}')
    WHERE unpaid > 0 GROUP BY ALL
"""


def duplicate_payments(
    spark: SparkSession, data_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Find likely duplicates: sequences of equal payments by one customer with gaps of at most `max_gap_days`.

    `overpaid` is the total of all but one payment in the sequence.
    """
    payments = Dataset(spark, data_dir)["src_payments"].filter("amount > 0")
    keys = ["customernumber", "amount"]
    periods = payments.selectExpr(
        *keys,
        "paymentdate AS first_date",
        "paymentdate AS last_date",
        "1 AS payment_count",
    )
    duplicates = merge_periods(periods, keys, max_gap_days).filter("payment_count > 1")
    return duplicates.withColumn(
        "overpaid", amount(expr("amount * (payment_count - 1)"))
    )


DUPLICATE_PAYMENTS_SQL = """
    WITH gaps AS (
        SELECT *, paymentdate - lag(paymentdate) OVER (PARTITION BY customernumber, amount ORDER BY paymentdate) AS gap
        FROM src_payments WHERE amount > 0)
    SELECT customernumber, amount, min(paymentdate) AS first_date, max(paymentdate) AS last_date,
           count(*) AS payment_count, sum(amount) - amount AS overpaid
    FROM (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY customernumber, amount ORDER BY paymentdate) AS run
          FROM gaps)
    GROUP BY customernumber, amount, run HAVING count(*) > 1
"""
