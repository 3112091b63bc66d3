"""Upsert by key with SQL MERGE semantics.

A full outer join supports neither broadcasting nor skew splitting, so the upsert runs in two passes. The
first finds the target rows that match the source and rejects ambiguous matches. The second applies updates
with a single left join on the target and inserts the unmatched source rows.
"""

from collections.abc import Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit, when

from starwharf.functions.text import quoted
from starwharf.operators.joins import lookup_join
from starwharf.sources.scratch import materialize_and_measure

OUTCOME_COLUMN = "upsert_outcome"


class UpsertOutcome(StrEnum):
    """The result of an upsert for a single row."""

    INSERTED = "inserted"
    CHANGED = "changed"
    UNCHANGED = "unchanged"
    KEPT = "kept"


class AmbiguousMatchError(ValueError):
    """Several incoming rows match one stored row, so the update has no single meaning."""


class UpsertMatches(NamedTuple):
    """The keys and count of matched target rows, and the target parts that contain changed rows."""

    keys: DataFrame
    count: int = 0
    changed_parts: Sequence[str] = ()


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Merge `source` into `target` by key and return the result.

    Matched target rows are updated with the source values, including nulls, except in the `insert_only`
    columns. Unmatched source rows are inserted without deduplication. Null keys never match and no rows are
    deleted. Raises `AmbiguousMatchError` if multiple source rows match the same target row.

    Both inputs are scanned more than once, so materialize them first if they are expensive to compute.
    """
    return upsert_with_outcome(target, source, keys, insert_only).drop(OUTCOME_COLUMN)


def upsert_with_outcome(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Merge like `upsert`, adding a column with each row's `UpsertOutcome`."""
    update_cols = [name for name in target.columns if name not in (*keys, *insert_only)]
    inserts_df = find_inserts(
        source.select(*map(quoted, target.columns)), find_matches(target, source, keys)
    )
    return apply_updates(target, source, keys, update_cols).unionByName(inserts_df)


def find_matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] = (),
    part_col: str | None = None,
) -> UpsertMatches:
    """Find the target rows that match the source, comparing `cols` to detect changes.

    This first pass reads only `keys`, `cols` and `part_col`, which identifies each row's part of the target.
    """
    grouped_df = source.groupBy(*keys).agg(
        expr("count(*) AS _sent"), expr(f"first({_struct_sql(cols)}) AS _new")
    )
    changed_part = when(
        expr(f"NOT {_struct_sql(cols)} <=> _new"), col(part_col) if part_col else ""
    )
    matched_df = lookup_join(target, grouped_df, keys, "inner").select(
        *keys, "_sent", changed_part.alias("_part")
    )
    matched_df, match_count, ambiguous_count, changed_parts = materialize_and_measure(
        matched_df, F.count("*"), count_if(col("_sent") > 1), collect_set("_part")
    )
    if ambiguous_count:
        raise AmbiguousMatchError(
            f"{ambiguous_count} stored row(s) match several incoming rows"
        )
    return UpsertMatches(matched_df.select(*keys), match_count, changed_parts)


def apply_updates(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Update `update_cols` in matched rows and add each row's outcome. Assumes at most one match per target row."""
    updates_df = source.selectExpr(
        *map(quoted, keys), f"{_struct_sql(update_cols)} AS _new"
    )
    return target.join(updates_df, list(keys), "left").selectExpr(
        *(
            _updated_value_sql(name) if name in update_cols else quoted(name)
            for name in target.columns
        ),
        f"""CASE WHEN _new IS NULL THEN '{UpsertOutcome.KEPT}'
                 WHEN {_struct_sql(update_cols)} <=> _new THEN '{UpsertOutcome.UNCHANGED}'
                 ELSE '{UpsertOutcome.CHANGED}' END AS {OUTCOME_COLUMN}""",
    )


def find_inserts(source: DataFrame, matches: UpsertMatches) -> DataFrame:
    """Return the unmatched source rows, marked as inserted."""
    if matches.count:
        source = lookup_join(
            source, matches.keys.distinct(), matches.keys.columns, "left_anti"
        )
    return source.withColumn(OUTCOME_COLUMN, lit(UpsertOutcome.INSERTED))


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})" if columns else "true"


def _updated_value_sql(column: str) -> str:
    name = quoted(column)
    return f"IF(_new IS NULL, {name}, _new.{name}) AS {name}"
