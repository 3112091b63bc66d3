"""Enforce a table spec's constraints on typed rows. Parquet itself enforces neither lengths nor NOT NULL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, expr

from starwharf.functions.text import quoted
from starwharf.schema import TableSpec


def conform(rows: DataFrame, spec: TableSpec, allow_nulls: bool = False) -> DataFrame:
    """Select the spec's columns by name and cast them to their declared types.

    Any job that reads the result fails on an invalid cast, a string over its maximum length or, unless
    `allow_nulls` is set, a null in a required column. Validation runs as a filter, so it survives column pruning.
    """
    cases = []
    for field in spec.fields:
        name = quoted(field.name)
        label = f"{spec.name}.{field.name}"
        if field.required and not allow_nulls:
            cases.append(f"WHEN {name} IS NULL THEN '{label} is required'")
        cast_fails = f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL"
        cases.append(f"WHEN {cast_fails} THEN '{label} does not fit {field.type}'")
        if field.max_length:
            cases.append(
                f"WHEN length({name}) > {field.max_length} THEN '{label} is too long'"
            )
    violation = expr(f"CASE {' '.join(cases)} END")
    return rows.filter(assert_true(violation.isNull(), violation).isNull()).selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.type}) AS {quoted(field.name)}"
            for field in spec.fields
        )
    )
