import json

import pytest

from starwharf.operators.quality import (
    QualityRule,
    check_tables,
    count_issues,
    failing_rows,
    parse_rules,
)
from starwharf.operators.views import query_views
from starwharf.plans.quality import dq_custom_sql
from starwharf.warehouse.star import standard_rules
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    line,
    fetch_one_row,
    make_order,
)

RULES = [
    QualityRule("null", "not_null", ("key",)),
    QualityRule("repeated", "unique", ("key",)),
    QualityRule("negative", "non_negative", ("n",)),
    QualityRule("not positive", "positive", ("n",)),
]


@pytest.fixture
def rows(frame):
    return frame(
        "key int, n int", (1, -1), (1, 0), (1, 1), (2, None), (None, 5), (None, 6)
    )


def counts(findings) -> dict:
    return {finding.rule_name: finding.issue_count for finding in findings}


def test_row_checks_count_failing_rows_and_unique_checks_count_duplicate_keys(rows):
    rules = [*RULES, QualityRule("repeated n", "unique", ("n",))]
    issue_counts = counts(check_tables({"t": rows}, {"t": rules}))
    assert issue_counts == {
        "null": 2,
        "repeated": 2,
        "negative": 1,
        "not positive": 2,
        "repeated n": 0,
    }


def test_all_checks_on_a_table_share_one_scan(rows):
    assert get_final_plan(count_issues(rows, RULES)).count("Scan") == 1


def test_failing_rows_are_listed_once_per_rule(rows):
    assert_rows_equal(
        failing_rows(rows, RULES).drop("key"),
        [
            ("null", 5),
            ("null", 6),
            ("negative", -1),
            ("not positive", -1),
            ("not positive", 0),
        ]
        + [("repeated", n) for n in (-1, 0, 1, 5, 6)],
    )


def test_rule_errors_do_not_block_other_rules(rows):
    broken_rules = [
        QualityRule("no such column", "positive", ("missing",)),
        QualityRule("syntax", sql="SELEC 1"),
        QualityRule("fails while running", sql="SELECT sum(1 DIV n) FROM t"),
        QualityRule("no number", sql="SELECT 'many'"),
        QualityRule("not a query", sql="DROP VIEW t"),
    ]
    findings = check_tables({"t": rows}, {"t": [*broken_rules, *RULES]})
    assert {finding.rule_name for finding in findings if finding.error_text} == {
        rule.name for rule in broken_rules
    }
    assert counts(findings)["repeated"] == 2


def test_table_without_rules_logs_warning(rows, caplog):
    assert check_tables({"t": rows}, {"t": [QualityRule("blank", sql=" ")]}) == []
    assert "no quality rules for table t" in caplog.text


def test_malformed_rules_are_reported_and_valid_rules_still_run(rows):
    entries = [{"rule": "prime", "check": "prime", "columns": ["n"]}]
    entries += [{"rule": "key", "chek": "unique", "columns": ["n"]}]
    rules = parse_rules(
        json.dumps(
            {
                "t": [
                    *entries,
                    7,
                    {"rule": "fine", "check": "positive", "columns": ["n"]},
                ]
            }
        )
    )
    findings = check_tables({"t": rows}, rules)
    assert counts(findings) == {"prime": None, "key": None, "7": None, "fine": 2}
    assert "needs columns" in findings[0].error_text


def test_standard_rule_count():
    assert sum(map(len, standard_rules().values())) == 19


@pytest.mark.parametrize(
    ("statement", "value"),
    [
        ("SELECT n FROM zone.t ORDER BY n DESC ;\n", 6),
        ("WITH k AS (SELECT t.key FROM ZONE.T) SELECT count(*) FROM k -- all", 6),
        ("SELECT 'zone.t {a}' FROM t", "zone.t {a}"),
        (
            "WITH t AS (SELECT * FROM zone.t WHERE n > 4) SELECT (SELECT count(*) FROM zone.t) - count(*) FROM t",
            4,
        ),
        (
            "SELECT max(zone.t.n) /* it's */ FROM `zone`.`t` JOIN `zone` . t other ON other.n = t.key",
            1,
        ),
        ('SELECT "zone.t" FROM `zone.t` AS x', "zone.t"),
    ],
)
def test_query_views_does_not_leak_temp_views(spark, rows, statement, value):
    tables_before = spark.catalog.listTables()
    assert query_views(statement, {"zone.t": rows}).first()[0] == value
    assert spark.catalog.listTables() == tables_before


def test_example_rule_file_produces_expected_findings(spark, odd_dir):
    early_shipping_count, bad_quantity_count, orphan_count = fetch_one_row(
        odd_dir,
        """SELECT (SELECT count(*) FROM raw_orders WHERE shippeddate < orderdate),
                  (SELECT count(*) FROM raw_orderdetails WHERE quantityordered <= 0),
                  (SELECT count(*) FROM raw_orderdetails ANTI JOIN raw_orders USING (ordernumber))""",
    )
    assert_rows_equal(
        dq_custom_sql(spark, odd_dir).selectExpr(
            "rule_name", "issue_count", "failed", "error_text <> ''"
        ),
        [
            ("early_shipping", early_shipping_count, False, None),
            ("bad_quantity", bad_quantity_count, False, None),
            ("orphan_lines", orphan_count, False, None),
            ("broken", None, True, True),
            ("no_rows", None, True, True),
        ],
    )


def test_rules_run_regardless_of_configured_table_name(spark, make_dataset, tmp_path):
    data_dir = make_dataset(
        raw_orders=[make_order(1, 1)] * 2,
        raw_orderdetails=[(*line(n), None) for n in (1, 1, 2)],
    )
    rules = {
        "fact_sales": [
            {"rule": "facts", "sql": "SELECT count(*) FROM processed_zone.fact_sales"},
            {"rule": "no header", "check": "not_null", "columns": ["status"]},
        ],
        "raw_orders": [
            {"rule": "repeats", "check": "unique", "columns": ["ordernumber"]}
        ],
        "other": [
            {"rule": "lines", "sql": "SELECT count(*) FROM orderdetails"},
            {"rule": "no table", "check": "unique", "columns": ["n"]},
        ],
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    assert_rows_equal(
        dq_custom_sql(spark, data_dir, str(tmp_path / "rules.json")).drop("error_text"),
        [("facts", 2, False), ("no header", 1, False), ("repeats", 1, False)]
        + [("lines", 3, False), ("no table", None, True)],
    )
