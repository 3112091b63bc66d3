"""Column profiling with exact statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import StringType, StructField

from starwharf.functions.text import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, computed in a single scan.

    All columns get row_count, null_count and distinct_count. String columns also get max_length and
    padded_count (values with a leading or trailing space); other types get min_text and max_text.
    """
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            *map(expr, _profile_expressions(field)),
        )
        for field in df.schema
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _profile_expressions(field: StructField) -> list[str]:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        is_padded = f"startswith({name}, ' ') OR endswith({name}, ' ')"
        type_stats = f"max(length({name}))", f"count_if({is_padded})", "NULL", "NULL"
    else:
        type_stats = "NULL", "NULL", f"min({name})", f"max({name})"
    max_length, padded_count, min_value, max_value = type_stats
    return [
        "count(*) AS row_count",
        f"count(*) - count({name}) AS null_count",
        f"count(DISTINCT {name}) AS distinct_count",
        f"int({max_length}) AS max_length",
        f"bigint({padded_count}) AS padded_count",
        f"string({min_value}) AS min_text",
        f"string({max_value}) AS max_text",
    ]
