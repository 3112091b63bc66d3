"""Data quality audits of the source and raw zone for missing, mismatched, orphaned and anomalous records."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    weekday,
    year,
)

from starwharf.functions.dates import month_start
from starwharf.functions.money import amount, line_value
from starwharf.operators.changes import key_conflicts, reconcile
from starwharf.operators.joins import lookup_join, union_all
from starwharf.operators.normalize import apply_landing_format
from starwharf.operators.periods import date_spine
from starwharf.operators.profile import profile_columns
from starwharf.operators.running import exact_medians, with_running_aggregates
from starwharf.operators.sampling import stratified_sample
from starwharf.plans import sql_parts as sql
from starwharf.sales import CUSTOMERS, ORDERS, PRODUCTS, RAW_TABLES
from starwharf.sources.dataset import RAW_ZONE_WATERMARK, Dataset

# Foreign keys between raw tables, as (child table, parent table, join key).
FOREIGN_KEYS = {
    "line_order": ("raw_orderdetails", "raw_orders", "ordernumber"),
    "line_product": ("raw_orderdetails", "raw_products", "productcode"),
    "order_customer": ("raw_orders", "raw_customers", "customernumber"),
    "product_line": ("raw_products", "raw_productlines", "productline"),
}


def late_order_detection(
    spark: SparkSession, data_dir: str, watermark: date = RAW_ZONE_WATERMARK
) -> DataFrame:
    """Find late-arriving orders, which a date watermark can skip, and flag those the raw zone missed.

    An order is late if it was entered after one with a later date. Order numbers define the entry sequence.
    """
    data = Dataset(spark, data_dir)
    orders_df = data["src_orders"].select("ordernumber", "orderdate")
    running_max_df = with_running_aggregates(
        orders_df, ["ordernumber"], maxima={"newest_before": "orderdate"}
    )
    loaded_df = (
        data["raw_orders"].select("ordernumber", lit(True).alias("loaded")).distinct()
    )
    return (
        running_max_df.filter("newest_before > orderdate")
        .join(loaded_df, "ordernumber", "left")
        .select(
            *running_max_df.columns,
            datediff("newest_before", "orderdate").alias("days_late"),
            ((col("orderdate") <= watermark) & isnull("loaded")).alias("missed"),
        )
    )


LATE_ORDER_DETECTION_SQL = f"""
    SELECT *, newest_before - orderdate AS days_late,
           orderdate <= '{RAW_ZONE_WATERMARK}'
               AND NOT EXISTS (FROM raw_orders r WHERE r.ordernumber = o.ordernumber) AS missed
    FROM (SELECT ordernumber, orderdate, max(orderdate) OVER (ORDER BY ordernumber) AS newest_before
          FROM src_orders) o
    WHERE newest_before > orderdate
"""


def reconcile_orders(
    spark: SparkSession, data_dir: str, watermark: date = RAW_ZONE_WATERMARK
) -> DataFrame:
    """Report orders that are missing from the raw zone up to the watermark, deleted at the source, or mismatched.

    Text differences introduced by the landing format are ignored.
    """
    data = Dataset(spark, data_dir)
    source_df = apply_landing_format(data["src_orders"])
    raw_df = apply_landing_format(data["raw_orders"])
    discrepancies_df = reconcile(
        source_df, raw_df, ORDERS.keys, is_due=col("orderdate") <= watermark
    )
    return discrepancies_df.withColumnRenamed("copy_rows", "raw_rows")


RECONCILE_ORDERS_SQL = f"""
    SELECT ordernumber,
           CASE WHEN NOT in_source THEN 'deleted' WHEN raw_rows = 0 AND is_due THEN 'missing'
                WHEN raw_rows > 0 AND differing <> '' THEN 'differs' END AS verdict,
           raw_rows, if(verdict = 'differs', differing, NULL) AS differing_columns
    FROM (SELECT coalesce(s.ordernumber, r.ordernumber) AS ordernumber, count(s.ordernumber) > 0 AS in_source,
                 bool_or(s.orderdate <= '{RAW_ZONE_WATERMARK}') AS is_due, count(r.ordernumber) AS raw_rows,
                 {sql.matching_column_names(ORDERS.columns[1:], 'bool_or(s.{0} IS DISTINCT FROM r.{0})')} AS differing
          FROM {sql.as_landed('src_orders', ORDERS.fields)} s
          FULL JOIN {sql.as_landed('raw_orders', ORDERS.fields)} r ON s.ordernumber = r.ordernumber
          GROUP BY 1)
    WHERE ordernumber IS NOT NULL AND verdict IS NOT NULL
"""


def reconcile_monthly_totals(
    spark: SparkSession, data_dir: str, watermark: date = RAW_ZONE_WATERMARK
) -> DataFrame:
    """Compare monthly order line control totals between the source (up to the watermark) and the full raw zone."""

    def sum_by_order(lines_df: DataFrame, *extra_group_cols: str) -> DataFrame:
        totals = count("*").alias("lines"), F.sum(line_value()).alias("value")
        return lines_df.groupBy("ordernumber", *extra_group_cols).agg(*totals)

    def sum_by_month(orders_df: DataFrame, prefix: str) -> DataFrame:
        return orders_df.groupBy("order_month").agg(
            F.sum("lines").alias(f"{prefix}_rows"),
            count("ordernumber").alias(f"{prefix}_order_count"),
            F.sum("value").alias(f"{prefix}_value"),
        )

    data = Dataset(spark, data_dir)
    month = month_start("orderdate")
    expected_df = (
        data["src_orders"]
        .filter(col("orderdate") <= watermark)
        .withColumn("order_month", month)
    )
    source_df = sum_by_month(
        sum_by_order(data["src_orderdetails"]).join(expected_df, "ordernumber"),
        "source",
    )
    raw_df = sum_by_month(
        sum_by_order(
            data["raw_orderdetails"].withColumn("order_month", month), "order_month"
        ),
        "raw",
    )
    joined_df = source_df.join(raw_df, "order_month", "full").fillna(0)
    return joined_df.select(
        "order_month",
        "source_rows",
        "raw_rows",
        "source_order_count",
        "raw_order_count",
        amount("source_value").alias("source_value"),
        amount("raw_value").alias("raw_value"),
        amount(col("raw_value") - col("source_value")).alias("value_gap"),
    )


RECONCILE_MONTHLY_TOTALS_SQL = f"""
    SELECT date_trunc('month', orderdate)::date AS order_month,
           count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS raw_rows,
           count(DISTINCT ordernumber) FILTER (is_source) AS source_order_count,
           count(DISTINCT ordernumber) FILTER (NOT is_source) AS raw_order_count,
           coalesce(sum({sql.LINE_VALUE}) FILTER (is_source), 0) AS source_value,
           coalesce(sum({sql.LINE_VALUE}) FILTER (NOT is_source), 0) AS raw_value,
           raw_value - source_value AS value_gap
    FROM (SELECT *, true AS is_source FROM {sql.DATED_LINES} WHERE orderdate <= '{RAW_ZONE_WATERMARK}'
          UNION ALL SELECT *, false FROM raw_orderdetails)
    GROUP BY 1
"""


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values in the raw zone that have no parent row, with a child row count for each."""
    data = Dataset(spark, data_dir)

    def find_orphans(
        relation_name: str, child: str, parent: str, key: str
    ) -> DataFrame:
        """Find orphaned keys with a single aggregation over the union of both tables.

        Spark would push an anti join below the aggregation and sort every child row.
        """
        child_df = data[child].select(key, lit(False).alias("is_parent"))
        keys_df = child_df.union(data[parent].select(key, lit(True))).filter(
            isnotnull(key)
        )
        agg_df = keys_df.groupBy(key).agg(
            count("*").alias("child_rows"), bool_or("is_parent").alias("has_parent")
        )
        orphans_df = agg_df.filter("NOT has_parent")
        missing_key = col(key).cast("string").alias("missing_key")
        return orphans_df.select(
            lit(relation_name).alias("relation_name"), missing_key, "child_rows"
        )

    return union_all(
        find_orphans(name, *relation) for name, relation in FOREIGN_KEYS.items()
    )


ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, {column}::varchar AS missing_key, count(*) AS child_rows
        FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY ALL"""
    for name, (child, parent, column) in FOREIGN_KEYS.items()
)


def duplicate_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in raw customers, products and orders, listing any columns with conflicting values."""
    data = Dataset(spark, data_dir)
    return union_all(
        key_conflicts(data[f"raw_{spec.name}"], spec.keys).select(
            lit(spec.name).alias("table_name"),
            col(spec.keys[0]).cast("string").alias("key_text"),
            "row_count",
            "version_count",
            "differing_columns",
        )
        for spec in (CUSTOMERS, PRODUCTS, ORDERS)
    )


DUPLICATE_CONFLICT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, {spec.keys[0]}::varchar AS key_text, count(*) AS row_count,
               count(DISTINCT t) AS version_count,
               nullif({sql.matching_column_names(spec.columns, 'count(DISTINCT [{0}]) > 1')}, '') AS differing_columns
        FROM raw_{spec.name} t WHERE {spec.keys[0]} IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""
    for spec in (CUSTOMERS, PRODUCTS, ORDERS)
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every raw zone column, to inform validation rules and column sizes."""
    data = Dataset(spark, data_dir)
    return union_all(
        profile_columns(data[f"raw_{name}"]).select(lit(name).alias("table_name"), "*")
        for name in RAW_TABLES
    )


_TEXT_PROFILE_TEMPLATE = (
    "max(length({0})), count(*) FILTER ({0} LIKE ' %' OR {0} LIKE '% '), NULL, NULL"
)
_VALUE_PROFILE_TEMPLATE = "NULL, NULL, min({0})::varchar, max({0})::varchar"
_PROFILE_UNION_QUERY = " UNION ALL ".join(
    f"""SELECT '{name}', '{field.name}', count(*), count(*) - count({field.name}), count(DISTINCT {field.name}),
               {(_TEXT_PROFILE_TEMPLATE if field.type == 'string' else _VALUE_PROFILE_TEMPLATE).format(field.name)}
        FROM raw_{name}"""
    for name, spec in RAW_TABLES.items()
    for field in spec.fields
)
COLUMN_PROFILE_SQL = f"""
    SELECT * FROM ({_PROFILE_UNION_QUERY}) t(table_name, column_name, row_count, null_count, distinct_count,
                                  max_length, padded_count, min_text, max_text)
"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with the median for the same weekday over the previous seven weeks.

    A day is flagged high above twice the median and low below half of it. Days without orders count as zero.
    """
    orders_by_day = Dataset(spark, data_dir)["src_orders"].groupBy(
        col("orderdate").alias("calendar_day")
    )
    counts_df = orders_by_day.agg(count("*").alias("order_count"))
    baseline_window = (
        Window.partitionBy(weekday("calendar_day"))
        .orderBy("calendar_day")
        .rowsBetween(-7, -1)
    )
    flag_sql = """CASE WHEN order_count > 2 * usual_count THEN 'high'
                   WHEN 2 * order_count < usual_count THEN 'low'
                   WHEN usual_count IS NOT NULL THEN 'normal' END"""
    return (
        date_spine(counts_df, "calendar_day")
        .join(counts_df, "calendar_day", "left")
        .fillna(0)
        .withColumn(
            "earlier", sort_array(collect_list("order_count").over(baseline_window))
        )
        .selectExpr(
            "calendar_day",
            "order_count",
            "IF(size(earlier) = 7, earlier[3], NULL) AS usual_count",
        )
        .withColumn("volume_flag", expr(flag_sql))
    )


DAILY_VOLUME_ANOMALIES_SQL = f"""
    WITH days AS (
        SELECT calendar_day, (SELECT count(*) FROM src_orders WHERE orderdate = calendar_day) AS order_count
        FROM {sql.ORDER_DATE_SPINE})
    SELECT *, CASE WHEN order_count > 2 * usual_count THEN 'high' WHEN 2 * order_count < usual_count THEN 'low'
                   WHEN usual_count IS NOT NULL THEN 'normal' END AS volume_flag
    FROM (SELECT *, (SELECT if(count(*) = 7, median(e.order_count)::bigint, NULL) FROM days e
                     WHERE d.calendar_day - e.calendar_day IN (7, 14, 21, 28, 35, 42, 49)) AS usual_count
          FROM days d)
"""


def price_outlier_lines(
    spark: SparkSession, data_dir: str, factor: int = 3
) -> DataFrame:
    """Return order lines priced more than `factor` times above or below their product's exact median price."""
    lines_df = Dataset(spark, data_dir)["src_orderdetails"].select(
        "ordernumber", "productcode", "priceeach"
    )
    medians_df = exact_medians(lines_df, ["productcode"], "priceeach").selectExpr(
        "productcode",
        "CAST(median AS decimal(11,3)) AS median_price",
        "group_rows AS line_count",
    )
    price = col("priceeach")
    median = col("median_price")
    return (
        lookup_join(lines_df, medians_df, ["productcode"], "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(*lines_df.columns, "median_price", "line_count")
    )


PRICE_OUTLIER_LINES_SQL = """
    SELECT ordernumber, productcode, priceeach, median_price, line_count
    FROM src_orderdetails
    JOIN (SELECT productcode, median(priceeach::decimal(11,3)) AS median_price, count(*) AS line_count
          FROM src_orderdetails GROUP BY ALL) USING (productcode)
    WHERE priceeach > 3 * median_price OR 3 * priceeach < median_price
"""


def audit_sample_orders(
    spark: SparkSession,
    data_dir: str,
    fraction: Decimal = Decimal("0.02"),
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic random sample of orders, stratified by status and year, with at least one per stratum."""
    orders_df = Dataset(spark, data_dir)["src_orders"]
    orders_df = orders_df.select(
        "status", year("orderdate").alias("order_year"), "ordernumber", "orderdate"
    )
    sample_df = stratified_sample(
        orders_df, ["status", "order_year"], "ordernumber", fraction, seed
    )
    return sample_df.select(
        "status", "order_year", "draw_no", "stratum_size", "ordernumber", "orderdate"
    )
