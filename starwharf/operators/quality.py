"""Data quality rules that count and list issues without blocking or modifying a load."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from importlib.resources.abc import Traversable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    stack,
    struct,
    when,
)

from starwharf.functions.text import quoted
from starwharf.operators.joins import lookup_join
from starwharf.operators.key_blocks import find_duplicate_candidates
from starwharf.operators.views import query_views
from starwharf.session import run_concurrently, create_small_df
from starwharf.sources.files import SharedPath

log = logging.getLogger(__name__)

UNIQUE = "unique"
RULE_FILE = "rule file"

# Failure predicate for each row-level check. Nulls pass the two range checks.
_ROW_CHECKS = {"not_null": "IS NULL", "non_negative": "< 0", "positive": "<= 0"}

_RULE_ERRORS = (PySparkException, Py4JJavaError, ArithmeticError, TypeError, ValueError)


@dataclass(frozen=True)
class QualityRule:
    """A named `check` on one or more columns, or a SQL query whose first value is the issue count.

    not_null, non_negative and positive count the rows in which any of the columns fails. unique counts
    the key values that occur more than once, treating nulls as equal. A rule that could not be parsed
    stores the error in `fault`, which is reported whenever the rule would have run.
    """

    name: str
    check: str | None = None
    columns: tuple[str, ...] = ()
    sql: str | None = None
    fault: str | None = None

    def __post_init__(self):
        if self.check is not None and not (
            self.check in (UNIQUE, *_ROW_CHECKS) and self.columns
        ):
            raise ValueError(
                f"rule {self.name!r} needs columns and one of {[UNIQUE, *_ROW_CHECKS]}"
            )

    def broken_by_row(self) -> Column:
        return expr(
            " OR ".join(
                f"{quoted(name)} {_ROW_CHECKS[self.check]}" for name in self.columns
            )
        )

    def issues_in_group(self) -> Column:
        """Build an aggregate that counts a group's issues. Uniqueness checks require grouping by their key."""
        return (
            (count("*") > 1).cast("bigint")
            if self.check == UNIQUE
            else count_if(self.broken_by_row())
        )


RulesByTable = Mapping[str, Sequence[QualityRule]]


class RuleResult(NamedTuple):
    """A rule's issue count, or the error that prevented its evaluation."""

    table_name: str
    rule_name: str
    issue_count: int | None
    error_text: str | None = None


RULE_RESULTS_SCHEMA = (
    "table_name string, rule_name string, issue_count bigint, error_text string"
)


def read_rules(file: SharedPath | Traversable) -> RulesByTable:
    """Read rules from a file. An unreadable file yields a single invalid rule so that it never blocks a load."""
    try:
        return parse_rules(file.read_text())
    except (*_RULE_ERRORS, OSError) as error:
        return {RULE_FILE: [QualityRule("is readable", fault=_summarize_error(error))]}


def parse_rules(text: str) -> RulesByTable:
    """Parse rules from JSON of the form {table: [{"rule", "check", "columns"} or {"rule", "sql"}]}."""
    config = json.loads(text)
    if not isinstance(config, dict):
        raise ValueError("rules must be listed by table")
    normalized = {
        table_name: entries if isinstance(entries, list) else [entries]
        for table_name, entries in config.items()
    }
    return {
        table_name: list(map(_parse_rule, entries))
        for table_name, entries in normalized.items()
    }


def check_tables(
    tables: Mapping[str, DataFrame | None],
    rules: RulesByTable,
    views: Mapping[str, DataFrame] | None = None,
    large: bool = False,
) -> list[RuleResult]:
    """Run each table's rules and log the results. An error in one rule is reported without stopping the others.

    SQL rules can query the session catalog and `views`, which defaults to the checked tables. If a table name
    maps to None, its SQL rules still run but its column checks report an error. With `large`, two extra scans
    prune most keys before the shuffle of a uniqueness check, without affecting the counts.
    """
    views = views or {name: rows for name, rows in tables.items() if rows is not None}
    results, tasks = [], []
    for table_name, rows in tables.items():
        table_rules = [
            rule
            for rule in rules.get(table_name, ())
            if rule.fault or rule.check or (rule.sql or "").strip()
        ]
        if not table_rules:
            log.warning("no quality rules for table %s", table_name)
        column_rules = [rule for rule in table_rules if rule.check]
        results += [
            RuleResult(table_name, rule.name, None, rule.fault)
            for rule in table_rules
            if rule.fault
        ]
        if rows is None:
            results += [
                RuleResult(table_name, rule.name, None, "there is no such table")
                for rule in column_rules
            ]
        else:
            tasks += [
                partial(_run_checks, table_name, rows, group, large)
                for group in _group_rules_by_scan(column_rules)
            ]
        tasks += [
            partial(_run_sql_rule, table_name, rule, views)
            for rule in table_rules
            if rule.sql and not rule.check
        ]
    if tasks:
        spark = next(iter(views.values())).sparkSession
        results += [
            result
            for task_results in run_concurrently(spark, tasks)
            for result in task_results
        ]
    for result in results:
        if result.error_text:
            log.error(
                "%s: rule %r failed: %s",
                result.table_name,
                result.rule_name,
                result.error_text,
            )
        else:
            log.info(
                "%s: %s: %s issue(s)",
                result.table_name,
                result.rule_name,
                result.issue_count,
            )
    return results


def rule_results_to_df(spark: SparkSession, results: Iterable[RuleResult]) -> DataFrame:
    return create_small_df(spark, results, RULE_RESULTS_SCHEMA)


def count_issues(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return (rule_name, issue_count) for row-level checks and at most one uniqueness check, in a single scan.

    If there is a uniqueness check, the row-level checks are computed in the same aggregation by key.
    """
    keys = [rule.columns for rule in rules if rule.check == UNIQUE]
    if len(keys) > 1:
        raise ValueError("one scan serves one uniqueness rule")
    rules_by_alias = {f"_issues_{index}": rule for index, rule in enumerate(rules)}
    groups = rows.groupBy(*keys[0]) if keys else rows.groupBy()
    group_counts = groups.agg(
        *(rule.issues_in_group().alias(alias) for alias, rule in rules_by_alias.items())
    )
    totals = group_counts.agg(
        *(F.sum(alias).alias(alias) for alias in rules_by_alias)
    ).fillna(0)
    stack_args = [
        item
        for alias, rule in rules_by_alias.items()
        for item in (lit(rule.name), alias)
    ]
    return totals.select(
        stack(lit(len(rules)), *stack_args).alias("rule_name", "issue_count")
    )


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count`. Nulls compare as equal."""
    return (
        rows.groupBy(*keys).agg(count("*").alias("row_count")).filter("row_count > 1")
    )


def failing_rows(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return each row once per check it fails, with the `rule_name`. SQL rules identify no rows and are skipped."""
    columns, violations = rows.columns, []
    for index, rule in enumerate(rule for rule in rules if rule.check):
        if rule.check == UNIQUE:
            key = struct(*rule.columns)
            flag = f"_repeated_{index}"
            duplicate_keys = repeated_keys(rows, rule.columns).select(
                key.alias("_key"), lit(True).alias(flag)
            )
            rows = lookup_join(rows.withColumn("_key", key), duplicate_keys, ["_key"])
            violations.append(when(col(flag), rule.name))
        else:
            violations.append(when(rule.broken_by_row(), rule.name))
    return rows.select(
        explode(array_compact(array(*violations))).alias("rule_name"), *columns
    )


def _parse_rule(entry: object) -> QualityRule:
    if not isinstance(entry, dict):
        return QualityRule(str(entry), fault="a rule must be a JSON object")
    name = str(entry.get("rule", "unnamed rule"))
    sql = entry.get("sql")
    try:
        if "columns" in entry and not (entry.get("check") or sql):
            raise ValueError("the rule names columns but no check")
        return QualityRule(
            name,
            entry.get("check"),
            tuple(map(str, entry.get("columns", ()))),
            sql and str(sql),
        )
    except (TypeError, ValueError) as error:
        return QualityRule(name, fault=_summarize_error(error))


def _group_rules_by_scan(rules: Sequence[QualityRule]) -> list[list[QualityRule]]:
    """Group row-level checks with the first uniqueness check; each other uniqueness check gets its own scan."""
    extra_unique_rules = [rule for rule in rules if rule.check == UNIQUE][1:]
    groups = [
        [rule for rule in rules if rule not in extra_unique_rules],
        *([rule] for rule in extra_unique_rules),
    ]
    return [group for group in groups if group]


def _run_checks(
    table_name: str, rows: DataFrame, rules: Sequence[QualityRule], large: bool = False
) -> list[RuleResult]:
    try:
        return [
            RuleResult(table_name, *count_row)
            for count_row in _collect_issue_counts(rows, rules, large)
        ]
    except _RULE_ERRORS as error:
        if len(rules) == 1:
            return [_error_result(table_name, rules[0], error)]
    return [
        result for rule in rules for result in _run_checks(table_name, rows, [rule])
    ]


def _collect_issue_counts(
    rows: DataFrame, rules: Sequence[QualityRule], large: bool
) -> list[Row]:
    unique_rule = next(
        (rule for rule in rules if rule.check == UNIQUE and len(rule.columns) > 1), None
    )
    if not (large and unique_rule and set(unique_rule.columns) <= set(rows.columns)):
        return count_issues(rows, rules).collect()
    other_rules = [rule for rule in rules if rule is not unique_rule]
    counts = count_issues(rows, other_rules).collect() if other_rules else []
    counts.insert(
        rules.index(unique_rule),
        count_issues(
            find_duplicate_candidates(rows, unique_rule.columns), [unique_rule]
        ).first(),
    )
    return counts


def _run_sql_rule(
    table_name: str, rule: QualityRule, views: Mapping[str, DataFrame]
) -> list[RuleResult]:
    try:
        first_row = query_views(rule.sql, views).first()
        if first_row is None:
            raise ValueError("the query returned no row")
        return [
            RuleResult(
                table_name,
                rule.name,
                None if first_row[0] is None else int(first_row[0]),
            )
        ]
    except _RULE_ERRORS as error:
        return [_error_result(table_name, rule, error)]


def _error_result(table_name: str, rule: QualityRule, error: Exception) -> RuleResult:
    return RuleResult(table_name, rule.name, None, _summarize_error(error))


def _summarize_error(error: Exception) -> str:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0] or type(error).__name__
