"""Running data quality rules over the raw zone and the star schema."""

from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from starwharf.operators.joins import union_all
from starwharf.operators.quality import (
    check_tables,
    count_issues,
    failing_rows,
    rule_results_to_df,
    read_rules,
    repeated_keys,
)
from starwharf.plans.star import (
    BUILD_DIM_CUSTOMERS_SQL,
    BUILD_DIM_PRODUCTS_SQL,
    BUILD_FACT_SALES_SQL,
)
from starwharf.sales import ORDERDETAILS, RAW_TABLES
from starwharf.session import run_concurrently
from starwharf.sources.dataset import Dataset
from starwharf.sources.files import SharedPath
from starwharf.sources.scratch import scratch_dir
from starwharf.sources.table import StoredTable
from starwharf.warehouse import Warehouse, build_star_table
from starwharf.warehouse.layout import build_zone_views
from starwharf.warehouse.star import RECIPES, normalize_rule_table_names, standard_rules


def count_issues_by_check(
    spark: SparkSession, data_dir: str, check_type: str
) -> DataFrame:
    """Return (table_name, rule_name, issue_count) for the standard rules of one check type on the raw tables."""
    dataset, counts = Dataset(spark, data_dir), []
    for name in RAW_TABLES:
        if rules := [
            rule for rule in standard_rules()[name] if rule.check == check_type
        ]:
            counts.append(
                count_issues(dataset[f"raw_{name}"], rules).select(
                    lit(name).alias("table_name"), "*"
                )
            )
    return union_all(counts)


def _issue_count_sql(table_name: str, rule_name: str, from_sql: str) -> str:
    return f"SELECT '{table_name}' AS table_name, '{rule_name}' AS rule_name, count(*) AS issue_count FROM {from_sql}"


def _null_count_sql(table_name: str, relation: str, *columns: str) -> str:
    any_null = " OR ".join(f"{name} IS NULL" for name in columns)
    return _issue_count_sql(
        table_name, f"null {' + '.join(columns)} values", f"{relation} WHERE {any_null}"
    )


def _duplicate_count_sql(table_name: str, relation: str, *columns: str) -> str:
    duplicate_groups = (
        f"(SELECT 1 FROM {relation} GROUP BY {', '.join(columns)} HAVING count(*) > 1)"
    )
    return _issue_count_sql(
        table_name, f"non unique {' + '.join(columns)} values", duplicate_groups
    )


def dq_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null key column in each raw table."""
    return count_issues_by_check(spark, data_dir, "not_null")


DQ_NULL_KEYS_SQL = " UNION ALL ".join(
    _null_count_sql(name, f"raw_{name}", *spec.keys)
    for name, spec in RAW_TABLES.items()
)


def dq_duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that occur more than once in each raw table."""
    return count_issues_by_check(spark, data_dir, "unique")


DQ_DUPLICATE_KEY_COUNT_SQL = " UNION ALL ".join(
    _duplicate_count_sql(name, f"raw_{name}", *spec.keys)
    for name, spec in RAW_TABLES.items()
)


def dq_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw products with a negative stock quantity."""
    return count_issues_by_check(spark, data_dir, "non_negative")


DQ_NEGATIVE_SQL = _issue_count_sql(
    "products", "negative value on quantity", "raw_products WHERE quantityinstock < 0"
)


def dq_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw products with a zero or negative price, separately for buy price and list price."""
    return count_issues_by_check(spark, data_dir, "positive")


DQ_NON_POSITIVE_SQL = " UNION ALL ".join(
    _issue_count_sql(
        "products",
        f"zero or negative value on {price_column}",
        f"raw_products WHERE {price_column} <= 0",
    )
    for price_column in ("buyprice", "msrp")
)


def dq_rule_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the three star tables and return issue counts for all standard rules on them and their inputs."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    build_table = partial(
        build_star_table, warehouse, read_raw=lambda name: dataset[f"raw_{name}"]
    )
    builds = run_concurrently(
        spark, [partial(build_table, table_name) for table_name in RECIPES]
    )
    return rule_results_to_df(
        spark, [result for build in builds for result in build.findings]
    ).drop("error_text")


DQ_RULE_SUITE_SQL = f"""
    WITH dim_customers AS ({BUILD_DIM_CUSTOMERS_SQL}), dim_products AS ({BUILD_DIM_PRODUCTS_SQL}),
         fact_sales AS ({BUILD_FACT_SALES_SQL})
    {DQ_NULL_KEYS_SQL} UNION ALL {DQ_DUPLICATE_KEY_COUNT_SQL}
    UNION ALL {DQ_NEGATIVE_SQL} UNION ALL {DQ_NON_POSITIVE_SQL}
    UNION ALL {_null_count_sql('dim_customers', 'dim_customers', 'customernumber')}
    UNION ALL {_duplicate_count_sql('dim_customers', 'dim_customers', 'customernumber')}
    UNION ALL {_null_count_sql('dim_products', 'dim_products', 'productcode')}
    UNION ALL {_duplicate_count_sql('dim_products', 'dim_products', 'productcode')}
    UNION ALL {_null_count_sql('fact_sales', 'fact_sales', 'ordernumber', 'productcode', 'customernumber')}
    UNION ALL {_duplicate_count_sql('fact_sales', 'fact_sales', 'ordernumber', 'productcode')}
"""


def dq_custom_sql(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Run every rule in a JSON file, continuing on errors.

    Rules can be grouped under any name, and can query the raw tables and the star tables derived from them.
    The default file, example_rules.json, includes an invalid rule, a blank rule and one that returns no rows.
    """
    rule_file = (
        SharedPath(spark, rules_path)
        if rules_path
        else files(__package__) / "example_rules.json"
    )
    rules = normalize_rule_table_names(read_rules(rule_file))
    dataset = Dataset(spark, data_dir)
    raw = {name: dataset[f"raw_{name}"] for name in RAW_TABLES}
    star = {
        target.name: transform(*map(raw.get, inputs))
        for target, inputs, transform in RECIPES.values()
    }
    results = check_tables(
        {name: (raw | star).get(name) for name in rules},
        rules,
        build_zone_views(raw, star),
    )
    return rule_results_to_df(spark, results).select(
        "rule_name",
        "issue_count",
        isnotnull("error_text").alias("failed"),
        "error_text",
    )


def dq_duplicate_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the raw order lines with their row counts."""
    return repeated_keys(
        Dataset(spark, data_dir)["raw_orderdetails"], ORDERDETAILS.keys
    )


DQ_DUPLICATE_KEY_LIST_SQL = """
    SELECT ordernumber, productcode, count(*) AS row_count
    FROM raw_orderdetails GROUP BY ALL HAVING count(*) > 1
"""


def dq_failed_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return the raw product rows that violate each rule, for manual correction."""
    products = Dataset(spark, data_dir)["raw_products"]
    violations = failing_rows(products, standard_rules()["products"])
    violations = violations.select(
        "rule_name", "productcode", "quantityinstock", "buyprice", "msrp"
    )
    violations_table = StoredTable(
        spark, out_dir or scratch_dir(spark, "findings"), violations.schema
    )
    violations_table.replace(violations)
    return violations_table.read()


DQ_FAILED_PRODUCTS_SQL = """
    WITH p AS (SELECT productcode, quantityinstock, buyprice, msrp FROM raw_products)
    SELECT 'null productcode values' AS rule_name, * FROM p WHERE productcode IS NULL
    UNION ALL SELECT 'non unique productcode values', * FROM p
              QUALIFY count(*) OVER (PARTITION BY productcode) > 1
    UNION ALL SELECT 'negative value on quantity', * FROM p WHERE quantityinstock < 0
    UNION ALL SELECT 'zero or negative value on buyprice', * FROM p WHERE buyprice <= 0
    UNION ALL SELECT 'zero or negative value on msrp', * FROM p WHERE msrp <= 0
"""
