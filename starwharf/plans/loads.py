"""Loading landed batches into the raw zone, and the underlying upserts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from starwharf.operators.incremental import Watermark
from starwharf.operators.normalize import apply_landing_format
from starwharf.operators.upsert import upsert
from starwharf.plans import sql_parts as sql
from starwharf.sales import (
    CUSTOMERS,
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
from starwharf.sources.scratch import materialize
from starwharf.warehouse import (
    INCREMENTAL,
    BatchRejected,
    Warehouse,
    extract_table,
    load_table,
)
from starwharf.warehouse.load import restore_batches, staged
from starwharf.warehouse.refresh import ingest_tables


def load_archive(
    spark: SparkSession, data_dir: str, table_name: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a table's archived batches in date order to a copy of its raw table and return the stored result.

    A batch with an invalid record, or with multiple records for an existing key, is reported and skipped;
    later batches still load.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    raw_table = warehouse.raw(table_name)
    restore = partial(restore_batches, warehouse, dataset["landed_lines"], table_name)
    run_concurrently(
        spark, [partial(raw_table.adopt, dataset[f"raw_{table_name}"]), restore]
    )
    load_table(warehouse, table_name, skip_rejected=True)
    return raw_table.read()


def _accepted_batches_sql(spec: TableSpec) -> str:
    """Build a recursive WITH clause over the batches. The `loaded` CTE holds the records of accepted batches."""
    keys = ", ".join(spec.keys)
    return f"""
    WITH RECURSIVE
    records AS (SELECT *, dense_rank() OVER (ORDER BY batch_date) AS batch FROM {sql.validated_records(spec)}),
    repeats AS (SELECT batch, {keys} FROM records GROUP BY ALL HAVING count(*) > 1),
    batches AS (
        SELECT batch,
               count(reason) > 0 OR batch IN (SELECT batch FROM repeats JOIN raw_{spec.name} USING ({keys}))
                   AS hopeless,
               (SELECT list(e.batch) FROM repeats r JOIN records e USING ({keys}) WHERE r.batch = b.batch)
                   AS rivals
        FROM records b GROUP BY batch),
    walk(batch, accepted) AS (
        SELECT 0::bigint, []::bigint[]
        UNION ALL
        SELECT b.batch, if(hopeless OR list_has_any(rivals, accepted), accepted, accepted || [b.batch])
        FROM walk w JOIN batches b ON b.batch = w.batch + 1),
    loaded AS (SELECT * FROM records WHERE batch IN (SELECT unnest(accepted) FROM walk))
    """


def _load_archive_sql(spec: TableSpec) -> str:
    keys = ", ".join(spec.keys)
    columns = ", ".join(spec.columns)
    return f"""
    {_accepted_batches_sql(spec)},
    inserts AS (
        SELECT * FROM loaded ANTI JOIN raw_{spec.name} USING ({keys})
        QUALIFY batch = min(batch) OVER (PARTITION BY {keys})),
    updates AS (
        SELECT * FROM loaded ANTI JOIN inserts USING (batch, {keys})
        QUALIFY batch = max(batch) OVER (PARTITION BY {keys})),
    grown AS (SELECT {columns} FROM raw_{spec.name} UNION ALL SELECT {columns} FROM inserts)
    SELECT {columns} FROM {sql.upserted('grown', 'updates', spec)}
    """


def load_raw_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived batches of customers. The sales representative is insert-only."""
    return load_archive(spark, data_dir, "customers", out_dir)


def load_raw_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived batches of products."""
    return load_archive(spark, data_dir, "products", out_dir)


def load_raw_productlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived batches of product lines."""
    return load_archive(spark, data_dir, "productlines", out_dir)


def load_raw_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived batches of orders. The order date and customer are insert-only."""
    return load_archive(spark, data_dir, "orders", out_dir)


def load_raw_orderdetails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archived batches of order lines. The order date is insert-only."""
    return load_archive(spark, data_dir, "orderdetails", out_dir)


LOAD_RAW_CUSTOMERS_SQL = _load_archive_sql(CUSTOMERS)
LOAD_RAW_PRODUCTS_SQL = _load_archive_sql(PRODUCTS)
LOAD_RAW_PRODUCTLINES_SQL = _load_archive_sql(PRODUCTLINES)
LOAD_RAW_ORDERS_SQL = _load_archive_sql(ORDERS)
LOAD_RAW_ORDERDETAILS_SQL = _load_archive_sql(ORDERDETAILS)


def load_rejection_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the whole archive and list the rejected batches, which must be re-extracted.

    The cause is `unsound record` or `repeated key`; the warehouse's load reports have the details.
    """
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(
        spark,
        [
            partial(load_archive, spark, data_dir, name, warehouse.root.path)
            for name in RAW_TABLES
        ],
    )
    rejected = warehouse.read_reports("loads").filter("cause IS NOT NULL")
    batch_date = (
        substring_index("batch_folder", "=", -1).try_cast("date").alias("batch_date")
    )
    return rejected.select("table_name", batch_date, "cause").distinct()


LOAD_REJECTION_REPORT_SQL = " UNION ALL ".join(
    f"""({_accepted_batches_sql(spec)}
         SELECT table_name, batch_date, if(count(reason) > 0, 'unsound record', 'repeated key') AS cause
         FROM records ANTI JOIN loaded USING (batch) GROUP BY ALL)"""
    for spec in RAW_TABLES.values()
)

_NEW_ORDERS = sql.as_landed(
    f"(FROM src_orders WHERE orderdate > '{RAW_ZONE_WATERMARK}')", ORDERS.fields
)


def load_raw_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str = "orders",
    watermark: Watermark = RAW_ZONE_WATERMARK,
) -> DataFrame:
    """Extract one table's next batch, load it into a copy of its raw table and return the stored result."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.raw(table_name).start_with(dataset[f"raw_{table_name}"])
    warehouse.control.seed(dict.fromkeys(ORDER_TABLES, watermark))
    ingest_tables(dataset, warehouse, (table_name,))
    return warehouse.raw(table_name).read()


LOAD_RAW_TABLE_SQL = (
    f"SELECT * EXCLUDE (outcome) FROM {sql.upserted('raw_orders', _NEW_ORDERS, ORDERS)}"
)


def staging_clone_reset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: Watermark = RAW_ZONE_WATERMARK,
) -> DataFrame:
    """Stage two batches of orders, split at the watermark, without merging; return the second batch's rows.

    Staging is truncated after every batch, so the result contains no rows from the first batch.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    warehouse.control.seed()
    first, second = (
        extract_table(dataset, warehouse, "orders", INCREMENTAL, until)
        for until in (watermark, None)
    )
    with staged(warehouse, first):
        pass
    with staged(warehouse, second) as [staged_batch]:
        if staged_batch.fault:
            raise BatchRejected(staged_batch.fault)
        return materialize(staged_batch.table.read())


STAGING_CLONE_RESET_SQL = f"SELECT * FROM {_NEW_ORDERS}"


def zone_table_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str = "orderdetails",
) -> DataFrame:
    """Create the zones and load a raw table directly from the source, enforcing its types and constraints."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.create()
    raw_table = warehouse.raw(table_name)
    raw_table.replace(Dataset(spark, data_dir).extract(table_name))
    return raw_table.read()


ZONE_TABLE_WRITE_SQL = f"SELECT * FROM {sql.DATED_LINES}"


def merge_source(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Return the result of upserting a full source extract into a raw table, without modifying any table."""
    dataset = Dataset(spark, data_dir)
    incoming = materialize(apply_landing_format(dataset.extract(spec.name)))
    return upsert(dataset[f"raw_{spec.name}"], incoming, spec.keys, spec.insert_only)


def _merge_source_sql(spec: TableSpec, source: str) -> str:
    merged = sql.upserted(f"raw_{spec.name}", sql.as_landed(source, spec.fields), spec)
    return f"SELECT * EXCLUDE (outcome) FROM {merged}"


def merge_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customers after a full load. The sales representative is insert-only."""
    return merge_source(spark, data_dir, CUSTOMERS)


def merge_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products after a full load."""
    return merge_source(spark, data_dir, PRODUCTS)


def merge_raw_productlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw product lines after a full load."""
    return merge_source(spark, data_dir, PRODUCTLINES)


def merge_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders after a full load. The order date and customer are insert-only."""
    return merge_source(spark, data_dir, ORDERS)


def merge_raw_orderdetails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order lines after a full load. The order date is insert-only."""
    return merge_source(spark, data_dir, ORDERDETAILS)


def upsert_whole_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders after a full load with no insert-only columns, which corrects dates and customers."""
    return merge_source(spark, data_dir, replace(ORDERS, insert_only=()))


MERGE_RAW_CUSTOMERS_SQL = _merge_source_sql(CUSTOMERS, "src_customers")
MERGE_RAW_PRODUCTS_SQL = _merge_source_sql(PRODUCTS, "src_products")
_ENCODED_PRODUCTLINES = (
    "(SELECT * REPLACE (base64(image) AS image) FROM src_productlines)"
)
MERGE_RAW_PRODUCTLINES_SQL = _merge_source_sql(PRODUCTLINES, _ENCODED_PRODUCTLINES)
MERGE_RAW_ORDERS_SQL = _merge_source_sql(ORDERS, "src_orders")
MERGE_RAW_ORDERDETAILS_SQL = _merge_source_sql(ORDERDETAILS, sql.DATED_LINES)
UPSERT_WHOLE_ORDERS_SQL = _merge_source_sql(
    replace(ORDERS, insert_only=()), "src_orders"
)
