"""Star schema build job: loads two dimensions and the sales fact from the raw zone."""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import cache
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, lit, struct

from starwharf import sales
from starwharf.functions.money import line_total
from starwharf.operators.cleaning import clean_and_deduplicate, drop_null_keys, project
from starwharf.operators.incremental import LoadWindow, filter_increment
from starwharf.operators.joins import lookup_join, union_all
from starwharf.operators.key_blocks import (
    KeyBitmapFilter,
    BlockDiff,
    diff_by_key_blocks,
)
from starwharf.operators.key_ranges import key_range_filter_from_summary, key_summary
from starwharf.operators.ordered_join import ordered_join
from starwharf.operators.quality import (
    RuleResult,
    RulesByTable,
    check_tables,
    parse_rules,
)
from starwharf.operators.upsert import OUTCOME_COLUMN
from starwharf.schema import TableSpec
from starwharf.sources.scratch import materialize_and_measure
from starwharf.sources.table import BatchId, StoredTable
from starwharf.warehouse.layout import Warehouse

_LINE_COLUMNS = [
    *sales.ORDERDETAILS.keys,
    "orderlinenumber",
    "quantityordered",
    "priceeach",
]


@cache
def standard_rules() -> RulesByTable:
    """Load the 19 built-in data quality rules, covering null keys, duplicate keys, stock levels and prices."""
    return parse_rules(files(__package__).joinpath("quality_rules.json").read_text())


def clean_customers(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate customers, dropping the sales representative column."""
    return clean_and_deduplicate(raw, sales.CUSTOMERS.keys, sales.DIM_CUSTOMERS.columns)


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate products. Rows with zero or negative stock or prices are kept."""
    return clean_and_deduplicate(raw, sales.PRODUCTS.keys, sales.PRODUCTS.columns)


def clean_productlines(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate product lines, keeping only the key and the plain-text description."""
    return clean_and_deduplicate(
        raw, sales.PRODUCTLINES.keys, ["productline", "textdescription"]
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate orders without filtering on status."""
    return clean_and_deduplicate(raw, sales.ORDERS.keys, sales.ORDERS.columns)


def clean_orderdetails(raw: DataFrame) -> DataFrame:
    """Keep the first row per order and product (by line number, quantity and price) and add the line total."""
    return with_line_total(
        clean_and_deduplicate(raw, sales.ORDERDETAILS.keys, _LINE_COLUMNS)
    )


def with_line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn("totalprices", line_total())


def select_product_line_descriptions(productlines: DataFrame) -> DataFrame:
    """Select each product line and its description, renamed to match the product dimension."""
    renames = {"textdescription": "textdescriptionproductline"}
    return project(productlines, ["productline", "textdescription"], renames)


def join_product_lines(products: DataFrame, productlines: DataFrame) -> DataFrame:
    """Build product dimension rows. Products with no matching product line get a null line description."""
    return lookup_join(
        products, select_product_line_descriptions(productlines), ["productline"]
    ).select(sales.DIM_PRODUCTS.columns)


def join_order_headers(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build sales fact rows by left-joining lines to order headers. Unmatched lines get null header columns."""
    line_columns = [
        name for name in sales.FACT_SALES.columns if name not in sales.ORDERS.columns
    ]
    joined = lines.select("ordernumber", *line_columns).join(
        orders, "ordernumber", "left"
    )
    return joined.select(sales.FACT_SALES.columns)


def product_rows(raw_products: DataFrame, raw_productlines: DataFrame) -> DataFrame:
    return join_product_lines(
        clean_products(raw_products), clean_productlines(raw_productlines)
    )


def sales_rows(raw_orders: DataFrame, raw_orderdetails: DataFrame) -> DataFrame:
    """Left-join cleaned order lines to cleaned headers in a single shuffle, returning rows in key order."""
    lines = project(
        drop_null_keys(raw_orderdetails, sales.ORDERDETAILS.keys), _LINE_COLUMNS
    )
    joined = ordered_join(
        lines,
        project(raw_orders, sales.ORDERS.columns),
        sales.ORDERS.keys,
        ["productcode"],
    )
    return with_line_total(joined).select(sales.FACT_SALES.columns)


def build_recent_sales(
    lines: DataFrame, orders: DataFrame, load_window: LoadWindow
) -> DataFrame:
    """Build sales fact rows directly from the source tables for orders in the load window."""
    return with_line_total(
        lines.join(filter_increment(orders, load_window), "ordernumber")
    ).select(sales.FACT_SALES.columns)


class StarTableDefinition(NamedTuple):
    """A star table's spec, its raw input tables and the transformation that derives its rows."""

    target: TableSpec
    inputs: tuple[str, ...]
    derive: Callable[..., DataFrame]

    @property
    def in_key_order(self) -> bool:
        """Whether `derive` returns rows already sorted in the table's storage order."""
        return self.target is sales.FACT_SALES


RECIPES = {
    "customers": StarTableDefinition(
        sales.DIM_CUSTOMERS, ("customers",), clean_customers
    ),
    "products": StarTableDefinition(
        sales.DIM_PRODUCTS, ("products", "productlines"), product_rows
    ),
    "orders": StarTableDefinition(sales.FACT_SALES, sales.ORDER_TABLES, sales_rows),
}


class StarBuildResult(NamedTuple):
    """The number of existing rows a build matched by key, and its pre- and post-build quality results."""

    table_name: str
    rows_matched: int
    findings: list[RuleResult]


def build_star_table(
    warehouse: Warehouse,
    table_name: str,
    rules: RulesByTable | None = None,
    read_raw: Callable[[str], DataFrame] | None = None,
) -> StarBuildResult:
    """Build the star table for customers, products or orders.

    Run quality checks on the raw tables, clean, join and upsert them in full, then run quality checks on
    the star table. Findings are logged, saved to the warehouse reports and returned; they never fail
    the build. Pass `read_raw` to read raw tables stored outside the warehouse.
    """
    if table_name not in RECIPES:
        raise ValueError(
            f"no star table is built from {table_name!r}; choose from {', '.join(RECIPES)}"
        )
    target, inputs, derive = RECIPES[table_name]
    versions = [warehouse.raw(name).version_number() for name in inputs]
    raw_tables = {
        name: read_raw(name) if read_raw else warehouse.raw(name).read()
        for name in inputs
    }
    table = warehouse.star(target.name)

    large = not (read_raw or all(warehouse.raw(name).is_small() for name in inputs))
    findings = check_and_report(warehouse, raw_tables, rules, large)
    matched_count = _upsert_differences(
        table, table.read(), derive(*raw_tables.values()), RECIPES[table_name]
    )
    if not read_raw:
        table.skip(versions)
    findings += check_and_report(
        warehouse, {target.name: table.read()}, rules, large=not table.is_small()
    )
    return StarBuildResult(target.name, matched_count, findings)


def update_fact(warehouse: Warehouse) -> StarBuildResult:
    """Incrementally update the sales fact for orders whose header or lines changed since the last build.

    The resulting table matches `build_star_table`, but the cost scales with the new batches rather than the
    full history. Quality checks are skipped because they require full table scans.
    """
    raw_tables = [warehouse.raw(name) for name in sales.ORDER_TABLES]
    fact = warehouse.star(sales.FACT_SALES.name)
    versions = [table.version_number() for table in raw_tables]
    processed_versions = fact.last_batch() or [0] * len(raw_tables)
    changed_keys = union_all(
        table.read_changed_since(version).select("ordernumber")
        for table, version in zip(raw_tables, processed_versions)
    )
    order_keys, key_range = _materialize_with_key_filter(
        changed_keys.distinct(), "ordernumber"
    )
    key_filter = KeyBitmapFilter(order_keys, "ordernumber")

    def read_changed_orders(table: StoredTable) -> DataFrame:
        """Read rows for the changed orders. Key ranges only prune files; the bitmap filter selects the rows."""
        return key_filter.matching(table.read().filter(key_range))

    rows = sales_rows(*map(read_changed_orders, raw_tables))
    matched_count = _upsert_differences(
        fact, read_changed_orders(fact), rows, RECIPES["orders"], versions
    )
    return StarBuildResult(sales.FACT_SALES.name, matched_count, [])


def merge_into_star(
    warehouse: Warehouse, table_name: str, incoming: DataFrame
) -> DataFrame:
    """Upsert already transformed rows into a star table and return all its rows with their `merge_action`.

    The action is `inserted`, `updated` (matched by key, even if no value changed) or `kept`.
    """
    table = warehouse.star(table_name)
    spec = sales.STAR_TABLES[table_name]
    batch, key_range = _materialize_with_key_filter(
        incoming.select(spec.columns), spec.keys[0]
    )
    matches = table.upsert(batch, spec.keys, key_range=key_range)
    matched_keys = matches.keys.distinct().withColumn("merge_action", lit("updated"))
    rows = table.read_with_outcome().join(matched_keys, list(spec.keys), "left")
    return rows.select(
        *spec.columns, coalesce("merge_action", OUTCOME_COLUMN).alias("merge_action")
    )


def check_and_report(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame | None],
    rules: RulesByTable | None = None,
    large: bool = False,
) -> list[RuleResult]:
    """Run quality rules (the standard ones by default) on the given tables, then save and return the findings."""
    rules = standard_rules() if rules is None else normalize_rule_table_names(rules)
    uses_sql = any(rule.sql for name in tables for rule in rules.get(name, ()))
    findings = check_tables(
        tables, rules, warehouse.views() if uses_sql else None, large
    )
    warehouse.add_report("quality", findings)
    return findings


def normalize_rule_table_names(rules: RulesByTable) -> RulesByTable:
    """Group rules by unprefixed, lowercase table name, so raw_zone.orders and raw_orders both map to orders."""
    normalized = defaultdict(list)
    for name, table_rules in rules.items():
        normalized[
            re.sub(r"^(raw_zone\.|processed_zone\.|raw_)", "", name.lower())
        ] += table_rules
    return dict(normalized)


def _upsert_differences(
    table: StoredTable,
    stored: DataFrame,
    rows: DataFrame,
    definition: StarTableDefinition,
    batch: BatchId | None = None,
) -> int:
    """Upsert the rows that differ from `stored` and return the number of stored rows matched by key.

    Most rows are expected to be unchanged. Skipping them limits file rewrites to new and changed rows.
    """
    if table.is_blank():
        table.append(rows, batch, definition.in_key_order)
        return 0
    keys = definition.target.keys
    unchanged_count, new_rows, rows, stored = (
        BlockDiff(0, None, rows, stored)
        if table.is_small()
        else diff_by_key_blocks(rows, stored, keys[0])
    )
    row_struct = struct(*stored.columns)
    observation = Observation()
    joined = rows.join(
        stored.select(*keys, row_struct.alias("_stored")), list(keys), "left"
    )
    observed = joined.observe(observation, count("_stored").alias("matched"))
    changed_rows = observed.filter(~row_struct.eqNullSafe(col("_stored"))).drop(
        "_stored"
    )
    changed_rows, key_range = _materialize_with_key_filter(changed_rows, keys[0])
    if new_rows is None:
        table.upsert(changed_rows.distinct(), keys, batch=batch, key_range=key_range)
    else:
        table.upsert(changed_rows.distinct().unionByName(new_rows), keys, batch=batch)
    return unchanged_count + observation.get["matched"]


def _materialize_with_key_filter(rows: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Materialize the rows and return them with a range predicate covering their `key` values."""
    materialized, summary = materialize_and_measure(rows, key_summary(rows, key))
    return materialized, key_range_filter_from_summary(key, summary)
