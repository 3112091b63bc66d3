"""Monthly product summary, updated incrementally from batches of new and corrected order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starwharf.functions.dates import month_start
from starwharf.functions.money import AMOUNT, amount, line_value
from starwharf.sales import ORDERDETAILS
from starwharf.sources.table import StoredTable

_GROUP_KEYS = ["order_month", "productcode"]
_LINE_KEYS = list(ORDERDETAILS.keys)
_TOTALS_SCHEMA = f"order_month date, productcode string, line_count bigint, units bigint, revenue {AMOUNT}"


class MonthlySummary:
    """Line count, units and revenue per month and product, maintained without re-aggregating the history.

    For each order line in a batch, a ledger records a reversal of any previous values and an entry with the
    current values. Entries that have not been applied yet are then added to the totals.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = StoredTable(
            spark,
            f"{path}/ledger",
            f"ordernumber bigint, batch_date date, {_TOTALS_SCHEMA}",
            _LINE_KEYS,
        )
        self._totals = StoredTable(spark, f"{path}/totals", _TOTALS_SCHEMA, _GROUP_KEYS)

    def read(self) -> DataFrame:
        return self._totals.read().filter("line_count > 0")

    def apply(self, lines: DataFrame, batch_date: date) -> None:
        """Apply a batch with one row per order line. This is idempotent, and batches may arrive out of order.

        Each line takes its month from its earliest batch, and its quantity and price from its latest batch.
        """
        self._post_last_entries()
        self._ledger.append(self._entries(lines, batch_date), batch_date.isoformat())
        self._post_last_entries()

    def _post_last_entries(self) -> None:
        """Apply the last ledger batch to the totals, which lag by one batch if a run stopped between the writes."""
        if batch_id := self._ledger.last_batch():
            self._totals.add_totals(
                self._ledger.read_last_write(), _GROUP_KEYS, batch_id
            )

    def _entries(self, lines: DataFrame, batch_date: date) -> DataFrame:
        previous_state_expr = """struct(
            min(batch_date) AS first_batch, max(batch_date) AS last_batch, sum(units) AS units, sum(revenue) AS revenue,
            min_by(order_month, batch_date) FILTER (WHERE line_count = 1) AS month) AS was"""
        previous_entries = self._ledger.read_near(lines, "ordernumber").join(
            lines, _LINE_KEYS, "left_semi"
        )
        incoming = lines.select(
            *_LINE_KEYS,
            lit(batch_date.isoformat()).cast("date").alias("batch_date"),
            month_start("orderdate").alias("month"),
            expr("coalesce(quantityordered, 0L) AS units"),
            amount(line_value()).alias("revenue"),
        )
        entries = incoming.join(
            previous_entries.groupBy(_LINE_KEYS).agg(expr(previous_state_expr)),
            _LINE_KEYS,
            "left",
        ).selectExpr(
            *_LINE_KEYS,
            "batch_date",
            """stack(2,
                IF(was IS NULL, 0, -1), was.month, -was.units, -was.revenue,
                1, IF(was.first_batch < batch_date, was.month, month),
                IF(was.last_batch > batch_date, was.units, units),
                IF(was.last_batch > batch_date, was.revenue, revenue)) AS (line_count, order_month, units, revenue)""",
        )
        return entries.filter("line_count <> 0")
