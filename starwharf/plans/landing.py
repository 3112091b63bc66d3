"""Writing, reading and inspecting landed CSV batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    when,
)

from starwharf.operators import normalize
from starwharf.operators.joins import union_all
from starwharf.operators.records import parse_records
from starwharf.plans import sql_parts as sql
from starwharf.sales import CUSTOMERS, ORDERDETAILS, PRODUCTS, RAW_TABLES
from starwharf.schema import TableSpec
from starwharf.session import run_concurrently
from starwharf.sources.dataset import Dataset, filter_table_records
from starwharf.sources.landing import read_landing, read_lines, write_landing
from starwharf.sources.scratch import materialize, scratch_dir
from starwharf.warehouse import Warehouse


def format_dates(
    spark: SparkSession, data_dir: str, table_name: str = "src_orders"
) -> DataFrame:
    """Format a table's date and timestamp columns as YYYY-MM-DD strings."""
    return normalize.format_dates(Dataset(spark, data_dir)[table_name])


FORMAT_DATES_SQL = """
    SELECT * REPLACE (strftime(orderdate, '%Y-%m-%d') AS orderdate,
                      strftime(requireddate, '%Y-%m-%d') AS requireddate,
                      strftime(shippeddate, '%Y-%m-%d') AS shippeddate)
    FROM src_orders
"""


def flatten_newlines(
    spark: SparkSession, data_dir: str, table_name: str = "src_orders"
) -> DataFrame:
    """Replace every CR and LF in a table's string columns with a space."""
    return normalize.flatten_newlines(Dataset(spark, data_dir)[table_name])


FLATTEN_NEWLINES_SQL = f"""
    SELECT * REPLACE ({sql.single_line('status')} AS status, {sql.single_line('comments')} AS comments)
    FROM src_orders
"""


def normalize_any_table(
    spark: SparkSession, data_dir: str, table_name: str = "events"
) -> DataFrame:
    """Normalize a table of any schema for landing: format dates as strings and replace line breaks."""
    return normalize.normalize(Dataset(spark, data_dir)[table_name])


NORMALIZE_ANY_TABLE_SQL = f"""
    SELECT * REPLACE (strftime(ts, '%Y-%m-%d') AS ts, {sql.single_line('event_type')} AS event_type,
                      {sql.single_line('props')} AS props)
    FROM events
"""


def landing_write_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str = "products",
) -> DataFrame:
    """Write a source table as CSV files, outside any warehouse, and return the written records."""
    return read_lines(spark, _land_source_table(spark, data_dir, out_dir, table_name))


LANDING_WRITE_CSV_SQL = (
    f"SELECT {sql.csv_line(PRODUCTS.columns)} AS csv_line FROM src_products"
)


def landing_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write customers to CSV and read them back with their schema. Only line breaks and empty strings are lost."""
    return read_landing(
        spark, _land_source_table(spark, data_dir, out_dir, "customers"), CUSTOMERS
    )


LANDING_ROUND_TRIP_SQL = (
    f"SELECT * FROM {sql.as_landed('src_customers', CUSTOMERS.fields)}"
)


def staging_load_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land all order lines and bulk-load the files with the raw table's schema, matching columns by position."""
    return read_landing(
        spark,
        _land_source_table(spark, data_dir, out_dir, "orderdetails"),
        ORDERDETAILS,
    )


STAGING_LOAD_CSV_SQL = (
    f"SELECT * FROM {sql.as_landed(sql.DATED_LINES, ORDERDETAILS.fields)}"
)


def landing_preview(spark: SparkSession, data_dir: str, lines: int = 5) -> DataFrame:
    """Return the first lines of every archived batch. Each task applies the per-batch limit locally."""
    batch_window = Window.partitionBy("table_name", "batch_date").orderBy(
        "file_id", "line_no"
    )
    return (
        Dataset(spark, data_dir)["landed_lines"]
        .select(
            "table_name",
            "batch_date",
            row_number().over(batch_window).alias("preview_no"),
            "csv_line",
        )
        .filter(col("preview_no") <= lines)
    )


LANDING_PREVIEW_SQL = """
    SELECT table_name, batch_date,
           row_number() OVER (PARTITION BY table_name, batch_date ORDER BY file_id, line_no) AS preview_no,
           csv_line
    FROM landed_lines QUALIFY preview_no <= 5
"""


def landing_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route valid archived records to their staging tables and invalid ones to the quarantine table.

    Returns the quarantined records, each with its first failed check as the reason.
    """
    archive = Dataset(spark, data_dir)["landed_lines"]
    warehouse = Warehouse(spark, out_dir)

    def parse(spec: TableSpec) -> DataFrame:
        """Parse once for both staging and quarantine. Only invalid records need their raw CSV line."""
        records = parse_records(filter_table_records(archive, spec), spec)
        return materialize(
            records.withColumn("csv_line", when(isnotnull("reason"), col("csv_line")))
        )

    parsed = dict(
        zip(
            RAW_TABLES,
            run_concurrently(
                spark, [partial(parse, spec) for spec in RAW_TABLES.values()]
            ),
        )
    )
    invalid_records = union_all(
        records.filter("reason IS NOT NULL").select(*archive.columns, "reason")
        for records in parsed.values()
    )
    writes = [partial(warehouse.quarantine().replace, invalid_records)]
    for name, records in parsed.items():
        writes.append(
            partial(warehouse.staging(name).replace, records.filter("reason IS NULL"))
        )
    run_concurrently(spark, writes)
    return warehouse.quarantine().read()


LANDING_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT file_id, line_no, table_name, batch_date, csv_line, reason
        FROM {sql.validated_records(spec)} WHERE reason IS NOT NULL"""
    for spec in RAW_TABLES.values()
)


def landing_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, records, invalid records, and distinct, duplicate and new keys in each archived batch."""
    dataset = Dataset(spark, data_dir)
    batch_columns = ["table_name", "batch_date"]
    batch_sizes = (
        dataset["landed_lines"]
        .filter(col("table_name").isin(*RAW_TABLES))
        .groupBy(*batch_columns, "file_id")
        .agg(count_if(col("line_no") != 1).alias("records"))
        .groupBy(*batch_columns)
        .agg(count("*").alias("file_count"), F.sum("records").alias("record_count"))
    )
    # After aggregation a key has at most one row per batch, so duplicates cannot skew its window partition.
    first_seen = F.min("batch_date").over(Window.partitionBy("table_name", "key"))
    key_stats = (
        union_all(_get_valid_keys(dataset, spec) for spec in RAW_TABLES.values())
        .groupBy(*batch_columns, "key")
        .agg(count("*").alias("records"))
        .withColumn("is_new", col("batch_date") == first_seen)
        .groupBy(*batch_columns)
        .agg(
            F.sum("records").alias("sound_count"),
            count("*").alias("key_count"),
            count_if(col("records") > 1).alias("repeated_keys"),
            count_if("is_new").alias("new_keys"),
        )
    )
    return (
        batch_sizes.join(key_stats, batch_columns, "left")
        .fillna(0)
        .withColumn("unsound_count", col("record_count") - col("sound_count"))
        .select(
            *batch_sizes.columns,
            "unsound_count",
            "key_count",
            "repeated_keys",
            "new_keys",
        )
    )


LANDING_BATCH_AUDIT_SQL = " UNION ALL ".join(
    f"""(WITH records AS (SELECT *, row({', '.join(spec.keys)}) AS k FROM {sql.validated_records(spec)}),
         keys AS (SELECT batch_date, k, count(*) AS n FROM records WHERE reason IS NULL GROUP BY ALL),
         firsts AS (SELECT k, min(batch_date) AS batch_date FROM keys GROUP BY k)
         SELECT table_name, batch_date, count(DISTINCT file_id) AS file_count,
                (SELECT count(*) FROM records WHERE batch_date = b.batch_date) AS record_count,
                (SELECT count(reason) FROM records WHERE batch_date = b.batch_date) AS unsound_count,
                (SELECT count(*) FROM keys WHERE batch_date = b.batch_date) AS key_count,
                (SELECT count(*) FROM keys WHERE batch_date = b.batch_date AND n > 1) AS repeated_keys,
                (SELECT count(*) FROM firsts WHERE batch_date = b.batch_date) AS new_keys
         FROM landed_lines b WHERE table_name = '{spec.name}' GROUP BY table_name, batch_date)"""
    for spec in RAW_TABLES.values()
)


def _land_source_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, table_name: str
) -> str:
    path = out_dir or scratch_dir(spark, "landing")
    write_landing(Dataset(spark, data_dir).extract(table_name), path)
    return path


def _get_valid_keys(dataset: Dataset, spec: TableSpec) -> DataFrame:
    """Return each valid record's key, serialized from typed values so that 007 and 7 compare equal."""
    key = concat_ws("\n", *(col(name).cast("string") for name in spec.keys))
    return dataset.sound_records(spec).select(
        lit(spec.name).alias("table_name"), "batch_date", key.alias("key")
    )
