"""Read and write landing files: UTF-8 CSV with a header, all fields quoted and CRLF line endings.

Each record is one physical line, so files of any size can be split across tasks. Gzip files are not
splittable, so their record count is capped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    format_string,
    isnull,
    lit,
    translate,
    when,
)
from pyspark.sql.types import StructType

from starwharf.operators.normalize import normalize
from starwharf.operators.records import parse_records
from starwharf.schema import TableSpec
from starwharf.sources.files import SharedPath

_CSV_FILE_OPTIONS = {
    "header": True,
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_FIELD_OPTIONS = {
    "quoteAll": True,
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
}
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 100_000,
}

# This delimiter never occurs within a line, so Spark's CSV source keeps lines intact but still handles headers.
_RAW_LINE_OPTIONS = {"sep": "\n", "quote": "", "escape": ""}


def write_landing(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write any flat DataFrame to a new landing directory: one CSV per task, or .csv.gz files if `compressed`."""
    normalize(df).write.options(
        **_CSV_FILE_OPTIONS,
        **_CSV_FIELD_OPTIONS,
        **(_GZIP_OPTIONS if compressed else {}),
    ).csv(path)


def read_lines(
    spark: SparkSession, path: str, spec: TableSpec | None = None
) -> DataFrame:
    """Read a landing directory as raw lines in a `csv_line` column, excluding headers.

    If a header does not match `spec`, Spark logs a warning and still skips it. The CSV source also drops
    blank lines, so these are read separately as text: they must count as invalid records.
    """
    schema = StructType().add(_build_csv_header(spec) if spec else "csv_line", "string")
    non_blank_df = (
        spark.read.schema(schema).options(header=True, **_RAW_LINE_OPTIONS).csv(path)
    )
    blank_df = spark.read.text(path).filter(
        r"""NOT startswith(value, '"') AND value RLIKE r'\A[\x00-\x20]*\z'"""
    )
    return non_blank_df.union(blank_df).toDF("csv_line")


def read_landing(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Parse a landing directory into typed columns by position. An invalid record fails the job that reads it."""
    error_message = format_string(
        "record of %s fails the %s check: %s", lit(spec.name), "reason", "csv_line"
    )
    parsed_df = parse_records(read_lines(spark, path, spec), spec)
    return parsed_df.filter(
        assert_true(isnull("reason"), error_message).isNull()
    ).select(spec.columns)


def preview_lines(spark: SparkSession, path: str, num_lines: int = 5) -> list[str]:
    """Return the first lines of a landing directory, typically a header and four records."""
    return [row.value for row in spark.read.text(path).take(num_lines)]


def write_batches(records_df: DataFrame, spec: TableSpec, path: str) -> dict[date, str]:
    """Write archived records (batch_date, csv_line) as landing files and return each batch's subdirectory.

    Blank records would be dropped and multiline records split. These are written on a single line
    prefixed with a question mark, so that each is read back as exactly one invalid record.
    """
    line = col("csv_line")
    is_single_quoted_line = (
        line.like('"%"') & ~line.contains("\r") & ~line.contains("\n")
    )
    flagged_line = concat(lit("?"), translate(line, "\r\n", "  "))
    lines_df = records_df.select(
        "batch_date",
        when(is_single_quoted_line, line)
        .otherwise(flagged_line)
        .alias(_build_csv_header(spec)),
    )
    lines_df.write.partitionBy("batch_date").options(
        escapeQuotes=False, **_CSV_FILE_OPTIONS, **_RAW_LINE_OPTIONS
    ).csv(path)
    folders = SharedPath(records_df.sparkSession, path).glob("batch_date=*")
    return {date.fromisoformat(folder.partition("=")[2]): folder for folder in folders}


def _build_csv_header(spec: TableSpec) -> str:
    return ",".join(f'"{name}"' for name in spec.columns)
