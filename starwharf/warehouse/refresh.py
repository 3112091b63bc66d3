"""End-to-end warehouse refresh: run every extract, load and build in one call.

The same call handles the initial load, routine refreshes and recovery from failure, because each step
resumes from its persisted state.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starwharf.operators.incremental import Watermark
from starwharf.operators.quality import RuleResult, RulesByTable
from starwharf.sales import ORDER_TABLES, RAW_TABLES, STAR_TABLES
from starwharf.session import run_concurrently, create_small_df
from starwharf.warehouse.extract import FULL_LOAD, INCREMENTAL, Source, extract_table
from starwharf.warehouse.layout import Warehouse
from starwharf.warehouse.load import load_table
from starwharf.warehouse.star import (
    RECIPES,
    StarTableDefinition,
    build_star_table,
    normalize_rule_table_names,
    check_and_report,
    update_fact,
)


class TableChange(NamedTuple):
    """Load statistics for one table. `rows_matched` counts existing rows matched by key, changed or not."""

    table_name: str
    rows_before: int
    rows_matched: int
    rows_after: int
    mark_after: str | None = None


class RefreshReport(NamedTuple):
    """Table changes and quality check results for a refresh or one of its steps."""

    changes: list[TableChange]
    findings: list[RuleResult]


def refresh_all(
    source: Source,
    warehouse: Warehouse,
    rules: RulesByTable | None = None,
    until: Watermark = None,
    lookback_days: int = 0,
    changed_only: bool = False,
) -> RefreshReport:
    """Refresh the five raw tables and three star tables from the source.

    Independent steps run concurrently. A failed step blocks its downstream steps: a dimension depends on
    its raw tables, and the fact table is written only after everything else has succeeded. `until` and
    `lookback_days` are passed to `extract_table`. With `changed_only`, `update_fact` updates the fact table
    incrementally. Rules for tables other than these eight run last.
    """

    def ingest(subject: str) -> RefreshReport:
        return RefreshReport(
            ingest_tables(
                source, warehouse, RECIPES[subject].inputs, until, lookback_days
            ),
            [],
        )

    def build(subject: str) -> RefreshReport:
        table = warehouse.star(RECIPES[subject].target.name)
        rows_before = table.count()
        is_incremental = changed_only and subject == "orders"
        result = (
            update_fact(warehouse)
            if is_incremental
            else build_star_table(warehouse, subject, rules)
        )
        change = TableChange(
            result.table_name, rows_before, result.rows_matched, table.count()
        )
        return RefreshReport([change], result.findings)

    def refresh_dimension(subject: str) -> RefreshReport:
        return _merge_reports(ingest(subject), build(subject))

    warehouse.create()
    tasks = [
        partial(ingest, "orders"),
        partial(refresh_dimension, "customers"),
        partial(refresh_dimension, "products"),
    ]
    upstream_reports = run_concurrently(warehouse.spark, tasks)
    return _merge_reports(
        *upstream_reports,
        build("orders"),
        RefreshReport([], _check_remaining_tables(warehouse, rules or {}))
    )


def ingest_tables(
    source: Source,
    warehouse: Warehouse,
    table_names: Sequence[str],
    until: Watermark = None,
    lookback_days: int = 0,
) -> list[TableChange]:
    """Extract tables as compressed CSV, incrementally if they have a watermark column, and load all pending batches."""

    def ingest(table_name: str) -> TableChange:
        raw_table = warehouse.raw(table_name)
        rows_before = raw_table.count()
        load_type = (
            INCREMENTAL
            if warehouse.control.current(table_name).load_column
            else FULL_LOAD
        )
        batch = extract_table(
            source,
            warehouse,
            table_name,
            load_type,
            until,
            lookback_days,
            compressed=True,
        )
        rows_matched = sum(
            result.rows_matched for result in load_table(warehouse, table_name)
        )
        return TableChange(
            table_name, rows_before, rows_matched, raw_table.count(), batch.mark
        )

    return run_concurrently(
        warehouse.spark, [partial(ingest, table_name) for table_name in table_names]
    )


def bootstrap_warehouse(
    warehouse: Warehouse, raw: Mapping[str, DataFrame], watermark: Watermark
) -> None:
    """Initialize the warehouse from five raw tables loaded externally up to `watermark`.

    The raw tables are copied unchanged and the star tables are derived from them. Tables that are already
    populated are skipped, so this is safe to retry after a failure.
    """

    def bootstrap_star_table(definition: StarTableDefinition) -> None:
        df = definition.derive(*(raw[name] for name in definition.inputs))
        warehouse.star(definition.target.name).start_with(df, definition.in_key_order)

    copy_tasks = [
        partial(warehouse.raw(name).start_with, df) for name, df in raw.items()
    ]
    run_concurrently(
        warehouse.spark,
        [
            *copy_tasks,
            *(
                partial(bootstrap_star_table, definition)
                for definition in RECIPES.values()
            ),
        ],
    )
    warehouse.control.seed(dict.fromkeys(ORDER_TABLES, watermark))


def changes_to_df(spark: SparkSession, changes: Iterable[TableChange]) -> DataFrame:
    schema = "table_name string, rows_before bigint, rows_matched bigint, rows_after bigint, mark_after string"
    return create_small_df(spark, changes, schema)


def _check_remaining_tables(
    warehouse: Warehouse, rules: RulesByTable
) -> list[RuleResult]:
    remaining_names = [
        name
        for name in normalize_rule_table_names(rules)
        if name not in RAW_TABLES | STAR_TABLES
    ]
    tables = {
        name: warehouse.raw(name).read() if name in warehouse.raw_tables else None
        for name in remaining_names
    }
    return check_and_report(warehouse, tables, rules)


def _merge_reports(*reports: RefreshReport) -> RefreshReport:
    return RefreshReport(
        [change for report in reports for change in report.changes],
        [finding for report in reports for finding in report.findings],
    )
