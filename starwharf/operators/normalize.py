"""Normalize a DataFrame of any schema for the landing zone. Columns are converted based on their data type."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starwharf.functions.dates import utc_date
from starwharf.functions.text import base64_text, landed_text, quoted, single_line

_DATE_FORMATTERS = {
    DateType: lambda col: col.cast("string"),
    TimestampNTZType: lambda col: col.cast("date").cast("string"),
    TimestampType: lambda col: utc_date(col).cast("string"),
}


def format_dates(df: DataFrame) -> DataFrame:
    """Format dates and timestamps as YYYY-MM-DD strings, using the stored date with no time zone conversion."""
    return _map_by_type(df, _DATE_FORMATTERS)


def flatten_newlines(df: DataFrame) -> DataFrame:
    """Replace each CR and each LF with a space in all string columns."""
    return _map_by_type(df, {StringType: single_line})


def normalize(df: DataFrame) -> DataFrame:
    """Format dates, flatten newlines and base64-encode binary columns."""
    return _map_by_type(
        df, {**_DATE_FORMATTERS, StringType: single_line, BinaryType: base64_text}
    )


def apply_landing_format(df: DataFrame) -> DataFrame:
    """Convert string and binary columns to the values they would have after being landed and loaded."""
    return _map_by_type(
        df,
        {
            StringType: landed_text,
            BinaryType: lambda col: landed_text(base64_text(col)),
        },
    )


def _map_by_type(
    df: DataFrame, converters: Mapping[type, Callable[[Column], Column]]
) -> DataFrame:
    columns = []
    for field in df.schema:
        convert = converters.get(type(field.dataType))
        name = quoted(field.name)
        columns.append(convert(F.col(name)).alias(field.name) if convert else name)
    return df.select(*columns)
