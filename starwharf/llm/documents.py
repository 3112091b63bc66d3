"""Shared helpers for operators that read a documents table."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Build a composite key that is safe for null or duplicate ids. Keys match only if both id and text match."""
    return struct(col("doc_id"), xxhash64(sanitize_text()).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to `max_rows` rows for model fitting: those with the lowest hash of `key_cols`, in hash order.

    A hash threshold filters out nearly all other rows before the shuffle, so few rows are sorted.
    """
    normalized_hash = shiftrightunsigned(xxhash64(*key_cols), 11) / float(1 << 53)
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, *key_cols)
        .limit(max_rows)
    )
