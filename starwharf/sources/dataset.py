"""A directory of Parquet tables: a source dump (src_*), a raw zone (raw_*) and a landing archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starwharf import sales
from starwharf.functions.money import line_value
from starwharf.operators.cleaning import keep_last_per_key
from starwharf.operators.incremental import (
    LoadWindow,
    filter_child_increment,
    filter_increment,
)
from starwharf.operators.key_blocks import KeyBitmapFilter
from starwharf.operators.records import parse_records
from starwharf.schema import Field, TableSpec

# Defaults for the jobs' date arguments: the latest date in the raw zone and the date of the source dump.
RAW_ZONE_WATERMARK = date(2024, 6, 30)
SOURCE_DATE = date(2024, 12, 31)

# One row per line of each landing file. Line 1 of a file is its header.
ARCHIVE_SCHEMA = "file_id bigint, line_no bigint, table_name string, batch_date date, csv_line string"
QUARANTINE_SCHEMA = f"{ARCHIVE_SCHEMA}, reason string"

_FIELDS = {
    "src_customers": sales.CUSTOMERS.fields,
    "src_products": sales.PRODUCTS.fields,
    "src_productlines": (
        *sales.PRODUCTLINES.without("image"),
        Field("image", "binary"),
    ),
    "src_orders": sales.ORDERS.fields,
    "src_orderdetails": sales.ORDERDETAILS.without("orderdate"),
    "src_payments": sales.PAYMENTS.fields,
    **{f"raw_{name}": spec.fields for name, spec in sales.RAW_TABLES.items()},
}
SCHEMAS = {
    name: TableSpec(name, fields, keys=()).ddl for name, fields in _FIELDS.items()
}
SCHEMAS["landed_lines"] = ARCHIVE_SCHEMA


def filter_table_records(archive_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter a landing archive to one table's records, excluding header lines."""
    return archive_df.filter((col("table_name") == spec.name) & (col("line_no") != 1))


class Dataset:
    """Reader for the tables at `<folder>/<name>.parquet`. Also serves as a source for extract jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def extract(
        self, table_name: str, load_window: LoadWindow | None = None
    ) -> DataFrame:
        """Extract all columns of a source table, filtered to `load_window` if given."""
        parent = sales.PARENT_TABLES.get(table_name)
        df = self.spark.read.parquet(f"{self.folder}/src_{table_name}.parquet")
        if not parent:
            return filter_increment(df, load_window)
        parent_df = self[f"src_{parent.table}"]
        if load_window and (
            load_window.after is not None or load_window.until is not None
        ):
            # Prefilter by parent key, or the join would shuffle the full child table on every run, even an empty one.
            df = KeyBitmapFilter(
                filter_increment(parent_df, load_window), parent.key
            ).narrow(df)
        return filter_child_increment(
            df, parent_df, parent.key, parent.date_column, load_window
        )

    def not_yet_entered(self, table_name: str) -> None:
        """Return None: a dump is static, so the watermark alone identifies new rows."""

    def order_lines(self) -> DataFrame:
        """Return the source order lines inner-joined to their orders."""
        return self["src_orderdetails"].join(self["src_orders"], "ordernumber")

    def valued_orders(self) -> DataFrame:
        """Return the source orders with their total line value as `amount`, null for orders without lines."""
        order_totals_df = (
            self["src_orderdetails"]
            .groupBy("ordernumber")
            .agg(F.sum(line_value()).alias("amount"))
        )
        return self["src_orders"].join(order_totals_df, "ordernumber", "left")

    def sound_records(self, spec: TableSpec) -> DataFrame:
        """Return a table's valid archived records as typed columns, with batch date, file ID and line number."""
        parsed_df = parse_records(
            filter_table_records(self["landed_lines"], spec), spec
        )
        return parsed_df.filter("reason IS NULL").select(
            "batch_date", "file_id", "line_no", *spec.columns
        )

    def batch_rows(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return the latest valid record per key and batch, in landing order, with `columns` (default: all)."""
        keys = ["batch_date", *spec.keys]
        value_columns = columns or [name for name in spec.columns if name not in keys]
        valid_df = self.sound_records(spec).select(
            *keys, "file_id", "line_no", *value_columns
        )
        return keep_last_per_key(valid_df, keys, ["file_id", "line_no"]).drop(
            "file_id", "line_no"
        )
