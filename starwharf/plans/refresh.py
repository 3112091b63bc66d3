"""End-to-end pipelines: initial load, incremental refresh, failure recovery and incremental fact table update."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starwharf.operators.incremental import Watermark
from starwharf.plans import sql_parts as sql
from starwharf.sales import (
    CUSTOMERS,
    FACT_SALES,
    ORDER_TABLES,
    ORDERDETAILS,
    ORDERS,
    PRODUCTLINES,
    PRODUCTS,
    RAW_TABLES,
)
from starwharf.schema import TableSpec
from starwharf.session import run_concurrently
from starwharf.sources.dataset import RAW_ZONE_WATERMARK, Dataset
from starwharf.sources.scratch import scratch_dir
from starwharf.warehouse import (
    INCREMENTAL,
    Warehouse,
    build_star_table,
    extract_table,
    refresh_all,
)
from starwharf.warehouse.refresh import (
    changes_to_df,
    ingest_tables,
    bootstrap_warehouse,
)
from starwharf.warehouse.star import update_fact


def refresh_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the five source tables through the landing and raw zones into the star schema.

    Returns the stored sales fact table enriched with names, countries and product lines from the stored dimensions.
    """
    warehouse = Warehouse(spark, out_dir)
    refresh_all(Dataset(spark, data_dir), warehouse)
    customers = (
        warehouse.star("dim_customers")
        .read()
        .select("customernumber", "customername", "country")
    )
    products = (
        warehouse.star("dim_products")
        .read()
        .select("productcode", "productname", "productline")
    )
    return (
        warehouse.star("fact_sales")
        .read()
        .join(customers, "customernumber", "left")
        .join(products, "productcode", "left")
        .select(
            *FACT_SALES.columns, "customername", "country", "productname", "productline"
        )
    )


_LANDED_FACT = f"""(
    SELECT *, {sql.LINE_VALUE} AS totalprices
    FROM {sql.as_landed(sql.ORDER_LINES, FACT_SALES.without('totalprices'))})"""

REFRESH_WAREHOUSE_SQL = f"""
    SELECT f.*, customername, country, productname, productline
    FROM {_LANDED_FACT} f
    LEFT JOIN {sql.as_landed('src_customers', CUSTOMERS.fields)} USING (customernumber)
    LEFT JOIN {sql.as_landed('src_products', PRODUCTS.fields)} USING (productcode)
"""


def refresh_warehouse_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: Watermark = RAW_ZONE_WATERMARK,
) -> DataFrame:
    """Bootstrap from the dataset's raw tables at `watermark`, refresh once and return per-table load metrics."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    bootstrap_warehouse(
        warehouse, {name: dataset[f"raw_{name}"] for name in RAW_TABLES}, watermark
    )
    return changes_to_df(spark, refresh_all(dataset, warehouse).changes)


def _table_change_sql(
    spec: TableSpec, source: str, star_table: str | None = None
) -> str:
    """Build the load metrics query for a raw table and, optionally, the star table with the same key."""
    keys = ", ".join(spec.keys)
    has_date = "orderdate" in spec.columns
    batch = (
        f"(FROM {source} WHERE orderdate > '{RAW_ZONE_WATERMARK}')"
        if has_date
        else source
    )
    watermark = (
        f"(SELECT coalesce(max(orderdate)::varchar, '{RAW_ZONE_WATERMARK}') FROM {batch})"
        if has_date
        else "NULL"
    )
    star_row = (
        f"UNION ALL SELECT '{star_table}', known, known, known + added, NULL FROM n"
        if star_table
        else ""
    )
    return f"""(
        WITH batch AS {sql.as_landed(batch, spec.pick(*spec.keys))},
        n AS (SELECT (SELECT count(*) FROM raw_{spec.name}) AS stored,
                     (SELECT count(*) FROM {sql.cleaned(spec, spec.keys)}) AS known,
                     (SELECT count(*) FROM raw_{spec.name} SEMI JOIN batch USING ({keys})) AS met,
                     (SELECT count(*) FROM batch ANTI JOIN raw_{spec.name} USING ({keys})) AS added)
        SELECT '{spec.name}' AS table_name, stored AS rows_before, met AS rows_matched,
               stored + added AS rows_after, {watermark}::varchar AS mark_after
        FROM n {star_row})"""


REFRESH_WAREHOUSE_INCREMENTAL_SQL = f"""
    {_table_change_sql(CUSTOMERS, 'src_customers', 'dim_customers')}
    UNION ALL {_table_change_sql(PRODUCTS, 'src_products', 'dim_products')}
    UNION ALL {_table_change_sql(PRODUCTLINES, 'src_productlines')}
    UNION ALL {_table_change_sql(ORDERS, 'src_orders')}
    UNION ALL {_table_change_sql(ORDERDETAILS, sql.DATED_LINES, 'fact_sales')}
"""


def refresh_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_run_until: Watermark = RAW_ZONE_WATERMARK,
) -> DataFrame:
    """Simulate failures while loading orders and lines; return the final fact table, which must be unaffected.

    The second of two runs is interrupted twice: after landing and after the raw upsert. Each attempt
    restarts from the beginning with a new `Warehouse` object, so it relies only on persisted state.
    """
    source = Dataset(spark, data_dir)
    path = out_dir or scratch_dir(spark, "warehouse")

    def stop_after_landing(warehouse: Warehouse) -> None:
        extract = partial(
            extract_table, source, warehouse, load_type=INCREMENTAL, compressed=True
        )
        run_concurrently(spark, [partial(extract, name) for name in ORDER_TABLES])

    def stop_after_raw_upsert(warehouse: Warehouse) -> None:
        ingest_tables(source, warehouse, ORDER_TABLES)

    def run_to_completion(warehouse: Warehouse, until: Watermark = None) -> DataFrame:
        warehouse.control.seed()
        ingest_tables(source, warehouse, ORDER_TABLES, until)
        return warehouse.star(build_star_table(warehouse, "orders").table_name).read()

    run_to_completion(Warehouse(spark, path), first_run_until)
    stop_after_landing(Warehouse(spark, path))
    stop_after_raw_upsert(Warehouse(spark, path))
    return run_to_completion(Warehouse(spark, path))


REFRESH_RESTART_AFTER_STOP_SQL = f"SELECT * FROM {_LANDED_FACT}"


def refresh_changed_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_watermarks: Sequence[Watermark] = (RAW_ZONE_WATERMARK, None),
) -> DataFrame:
    """Load orders and order lines up to each end watermark in turn, and return the stored fact table.

    After each load, only the affected orders are cleaned and joined again.
    """
    source = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.control.seed()
    for end_watermark in end_watermarks:
        ingest_tables(source, warehouse, ORDER_TABLES, end_watermark)
        update_fact(warehouse)
    return warehouse.star("fact_sales").read()


REFRESH_CHANGED_ORDERS_SQL = f"SELECT * FROM {_LANDED_FACT}"
