"""Money arithmetic. Amounts stay exact decimals; only rates are floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    try_divide,
    when,
)

from starwharf.schema import MONEY

AMOUNT = "decimal(38,2)"


def line_value(unit_price: Column | str = "priceeach") -> Column:
    """Multiply an order line's quantity by a unit price, in a type wide enough to avoid overflow."""
    return col("quantityordered") * (
        col(unit_price) if isinstance(unit_price, str) else unit_price
    )


def line_total() -> Column:
    """Cast the line value to the fact table's money type. Overflow fails the job regardless of ANSI mode."""
    value = line_value()
    overflow_error = raise_error(
        concat(lit(f"line total does not fit {MONEY}: "), value.cast("string"))
    )
    return coalesce(
        value.try_cast(MONEY), when(value.isNotNull(), overflow_error).cast(MONEY)
    )


def amount(value: Column | str) -> Column:
    """Cast a value to the money type used in reports, replacing null with 0."""
    return coalesce(value, lit(0)).cast(AMOUNT)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the exact sum of the non-null values, or 0 if there are none."""
    return amount(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator` without rounding. Division by zero returns null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
