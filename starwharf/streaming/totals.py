"""Streaming aggregations: data quality metrics, sliding-window revenue, order sessions and customer balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    struct,
)

from starwharf.functions.compare import any_null
from starwharf.functions.dates import week_start
from starwharf.functions.money import AMOUNT, amount, line_value
from starwharf.operators.key_ranges import key_range_filter
from starwharf.operators.periods import merge_periods
from starwharf.sales import ORDERDETAILS, VOIDED
from starwharf.streaming.job import StreamJob


class QualityMonitor(StreamJob):
    """Maintains data quality counts per order date from a stream of order lines.

    A ledger table stores counts per key and batch. A key counts as a duplicate only in the batch where its
    row count first reaches two, so the report can be updated incrementally from the latest ledger entries.
    """

    _COUNTS = (
        "row_count bigint, null_key_rows bigint, repeated_keys bigint, "
        "negative_quantity_rows bigint, nonpositive_price_rows bigint"
    )

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        report_schema = f"orderdate date, {self._COUNTS}"
        self._ledger = self._table(
            "keys",
            f"ordernumber bigint, productcode string, {report_schema}",
            ORDERDETAILS.keys,
        )
        self._report = self._table("report", report_schema, ["orderdate"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_columns = ["orderdate", *ORDERDETAILS.keys]
        # Struct equality treats null fields as equal, which makes this a null-safe join key.
        join_key = struct(group_columns).alias("key")
        counts_df = batch_df.groupBy(group_columns).agg(
            count("*").alias("row_count"),
            count_if(any_null(ORDERDETAILS.keys)).alias("null_key_rows"),
            count_if(col("quantityordered") < 0).alias("negative_quantity_rows"),
            count_if(col("priceeach") <= 0).alias("nonpositive_price_rows"),
        )
        prior_counts_df = (
            self._ledger.read_near(batch_df, "ordernumber")
            .groupBy(join_key)
            .agg(F.sum("row_count").alias("before"))
        )
        entries_df = (
            counts_df.select("*", join_key)
            .join(prior_counts_df, "key", "left")
            .fillna({"before": 0})
            .withColumn(
                "repeated_keys", expr("bigint(before < 2 AND before + row_count >= 2)")
            )
        )
        self._ledger.append(entries_df, batch_id)
        self._report.add_totals(self._ledger.read_last_write(), ["orderdate"], batch_id)

    def read(self) -> DataFrame:
        return self._report.read()


class SlidingRevenue(StreamJob):
    """Aggregates sales per product line over sliding windows that are `weeks` weeks long and start every Monday.

    Order lines containing nulls are dropped. Exact duplicates are counted once, however late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        products: DataFrame,
        path: str | None = None,
        weeks: int = 4,
    ):
        super().__init__(spark, path)
        self.products = products.select("productcode", "productline")
        self.weeks = weeks
        self._counted = self._table("lines", ORDERDETAILS.ddl, ORDERDETAILS.keys)
        schema = f"window_start date, productline string, line_count bigint, units bigint, revenue {AMOUNT}"
        self._windows = self._table("windows", schema, ["window_start", "productline"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._counted.read_near(batch_df, "ordernumber")
        self._counted.append(
            batch_df.dropna()
            .distinct()
            .join(existing_df, ORDERDETAILS.columns, "left_anti"),
            batch_id,
        )
        weekly_df = (
            self._counted.read_last_write()
            .join(self.products, "productcode", "left")
            .groupBy("productline", week_start("orderdate").alias("monday"))
            .agg(
                count("*").alias("line_count"),
                F.sum("quantityordered").alias("units"),
                F.sum(line_value()).alias("revenue"),
            )
        )
        window_starts = array(
            *(date_sub("monday", 7 * week_offset) for week_offset in range(self.weeks))
        )
        windows_df = weekly_df.withColumn("window_start", explode(window_starts))
        self._windows.add_totals(windows_df, ["window_start", "productline"], batch_id)

    def read(self) -> DataFrame:
        return self._windows.read()


class OrderSessionizer(StreamJob):
    """Groups each customer's orders into sessions with at most `max_gap_days` between consecutive orders.

    Only sessions are stored. A late order is merged as a one-day session and may bridge two existing ones.
    Sessions are clustered by end date, and only files with a session within the gap of a new order are rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, max_gap_days: int = 7
    ):
        super().__init__(spark, path)
        self.max_gap_days = max_gap_days
        schema = (
            "customernumber bigint, first_date date, last_date date, order_count bigint"
        )
        self._bursts = self._table("bursts", schema, ["last_date", "customernumber"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["customernumber"]
        gap_days = self.max_gap_days
        new_sessions_df = batch_df.selectExpr(
            *keys,
            "orderdate AS first_date",
            "orderdate AS last_date",
            "1 AS order_count",
        )
        orders = batch_df.selectExpr("customernumber AS buyer", "orderdate").distinct()
        is_within_gap = f"(orderdate BETWEEN first_date - {gap_days} AND last_date + {gap_days}) IS NOT FALSE"
        self._bursts.rewrite(
            lambda stored: stored.join(
                orders,
                expr(f"buyer <=> customernumber AND {is_within_gap}"),
                "left_semi",
            ),
            lambda stored: merge_periods(stored.union(new_sessions_df), keys, gap_days),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._bursts.read()


class CustomerBalances(StreamJob):
    """Maintains billed and paid totals per customer from streams of order lines and payments.

    Lines of voided or unknown orders are not billed.
    """

    def __init__(
        self,
        spark: SparkSession,
        orders: DataFrame,
        customers: DataFrame,
        path: str | None = None,
    ):
        super().__init__(spark, path)
        self.orders = orders.filter(col("status") != VOIDED).select(
            "ordernumber", "customernumber"
        )
        self.limits = customers.select("customernumber", "creditlimit")
        self._balances = self._table(
            "balances",
            f"customernumber bigint, billed {AMOUNT}, paid {AMOUNT}, balance {AMOUNT}",
            ["customernumber"],
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        lines, payments = streams
        billed_df = lines.select("ordernumber", line_value().alias("billed"))
        return billed_df.unionByName(
            payments.selectExpr("customernumber", "amount AS paid"),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.filter("ordernumber IS NOT NULL")
        payments = batch_df.filter("customernumber IS NOT NULL")
        order_totals_df = lines.groupBy("ordernumber").agg(
            F.sum("billed").alias("billed")
        )
        billed_df = order_totals_df.join(
            self.orders.filter(key_range_filter(lines, "ordernumber")), "ordernumber"
        )
        balance_changes_df = (
            payments.unionByName(billed_df, allowMissingColumns=True)
            .withColumns({"billed": amount("billed"), "paid": amount("paid")})
            .withColumn("balance", col("billed") - col("paid"))
        )
        self._balances.add_totals(balance_changes_df, ["customernumber"], batch_id)

    def read(self) -> DataFrame:
        """Return the balances with an `over_limit` flag, which is null if the credit limit is unknown."""
        balances_df = self._balances.read().join(self.limits, "customernumber", "left")
        return balances_df.withColumn(
            "over_limit", col("balance") > col("creditlimit")
        ).drop("creditlimit")
