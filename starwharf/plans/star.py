"""Jobs for the individual raw zone cleaning steps and for building the star schema."""

from pyspark.sql import DataFrame, SparkSession

from starwharf.operators.cleaning import drop_null_keys, keep_first_per_key, project
from starwharf.plans import sql_parts as sql
from starwharf.sales import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_SALES,
    ORDERDETAILS,
    ORDERS,
    PRODUCTLINES,
    PRODUCTS,
)
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import materialize_as_view
from starwharf.warehouse import Warehouse, build_star_table, star


def filter_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw order lines with a null order number or product code."""
    return drop_null_keys(
        Dataset(spark, data_dir)["raw_orderdetails"], ORDERDETAILS.keys
    )


FILTER_NULL_KEYS_SQL = (
    "FROM raw_orderdetails WHERE ordernumber IS NOT NULL AND productcode IS NOT NULL"
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price list from the raw products by selecting four columns and renaming the price columns."""
    columns = ["productline", "productcode", "msrp", "buyprice"]
    renames = {"msrp": "list_price", "buyprice": "unit_cost"}
    return project(Dataset(spark, data_dir)["raw_products"], columns, renames)


PROJECT_COLUMNS_SQL = """
    SELECT productline, productcode, msrp AS list_price, buyprice AS unit_cost FROM raw_products
"""


def derive_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a line total to each raw order line. The total is null if the price or quantity is null."""
    return star.with_line_total(Dataset(spark, data_dir)["raw_orderdetails"])


DERIVE_LINE_TOTAL_SQL = (
    f"SELECT *, {sql.LINE_VALUE} AS totalprices FROM raw_orderdetails"
)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw orders by order number, preferring shipped rows. Null keys form a single group."""
    return keep_first_per_key(
        Dataset(spark, data_dir)["raw_orders"], ORDERS.keys, order_by=["shippeddate"]
    )


DEDUP_BY_KEY_SQL = """
    SELECT DISTINCT ON (ordernumber) * FROM raw_orders
    ORDER BY shippeddate, orderdate, requireddate, status, comments, customernumber
"""


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw customers."""
    return star.clean_customers(Dataset(spark, data_dir)["raw_customers"])


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw products."""
    return star.clean_products(Dataset(spark, data_dir)["raw_products"])


def clean_productlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw product lines, keeping the plain-text description."""
    return star.clean_productlines(Dataset(spark, data_dir)["raw_productlines"])


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw orders."""
    return star.clean_orders(Dataset(spark, data_dir)["raw_orders"])


def clean_orderdetails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw order lines, keeping the first by line number, quantity and price."""
    return star.clean_orderdetails(Dataset(spark, data_dir)["raw_orderdetails"])


CLEAN_CUSTOMERS_SQL = f"FROM {sql.cleaned(CUSTOMERS, DIM_CUSTOMERS.columns)}"
CLEAN_PRODUCTS_SQL = f"FROM {sql.cleaned(PRODUCTS, PRODUCTS.columns)}"
CLEAN_PRODUCTLINES_SQL = (
    f"FROM {sql.cleaned(PRODUCTLINES, ['productline', 'textdescription'])}"
)
CLEAN_ORDERS_SQL = f"FROM {sql.cleaned(ORDERS, ORDERS.columns)}"
CLEAN_ORDERDETAILS_SQL = f"""
    SELECT *, {sql.LINE_VALUE} AS totalprices
    FROM {sql.cleaned(ORDERDETAILS, [*ORDERDETAILS.keys, 'orderlinenumber', 'quantityordered', 'priceeach'])}
"""


def join_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned products to their product line descriptions to produce the product dimension rows."""
    dataset = Dataset(spark, data_dir)
    return star.product_rows(dataset["raw_products"], dataset["raw_productlines"])


JOIN_PRODUCT_LINES_SQL = f"""
    SELECT p.*, textdescription AS textdescriptionproductline
    FROM ({CLEAN_PRODUCTS_SQL}) p LEFT JOIN ({CLEAN_PRODUCTLINES_SQL}) USING (productline)
"""


def join_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned order lines to their order headers to produce the sales fact rows."""
    dataset = Dataset(spark, data_dir)
    return star.sales_rows(dataset["raw_orders"], dataset["raw_orderdetails"])


JOIN_ORDER_HEADERS_SQL = f"""
    SELECT {', '.join(FACT_SALES.columns)}
    FROM ({CLEAN_ORDERDETAILS_SQL}) LEFT JOIN ({CLEAN_ORDERS_SQL}) USING (ordernumber)
"""


def materialize_intermediate(
    spark: SparkSession, data_dir: str, view_name: str = "clean_orders"
) -> DataFrame:
    """Materialize the cleaned orders as a view for reuse by later SQL in the session."""
    return materialize_as_view(clean_orders(spark, data_dir), view_name)


MATERIALIZE_INTERMEDIATE_SQL = CLEAN_ORDERS_SQL


def build_from_raw(
    spark: SparkSession, data_dir: str, table_name: str, out_dir: str | None = None
) -> DataFrame:
    """Run `build_star_table` on the dataset's raw tables and return the stored star table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    result = build_star_table(
        warehouse, table_name, read_raw=lambda name: dataset[f"raw_{name}"]
    )
    return warehouse.star(result.table_name).read()


def build_dim_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and clean the raw customers, then upsert them into the customer dimension."""
    return build_from_raw(spark, data_dir, "customers", out_dir)


def build_dim_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, clean and join the raw products and product lines, then upsert them into the product dimension."""
    return build_from_raw(spark, data_dir, "products", out_dir)


def build_fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, clean and join the raw orders and order lines, then upsert them into the sales fact table."""
    return build_from_raw(spark, data_dir, "orders", out_dir)


BUILD_DIM_CUSTOMERS_SQL = CLEAN_CUSTOMERS_SQL
BUILD_DIM_PRODUCTS_SQL = JOIN_PRODUCT_LINES_SQL
BUILD_FACT_SALES_SQL = JOIN_ORDER_HEADERS_SQL
