"""Shuffle and write volumes, and that the optimizations reducing them preserve results. All data is synthetic."""

import gzip

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starwharf.models import recommendations
from starwharf.operators import baskets, key_blocks, ordered_join
from starwharf.operators.incremental import LoadWindow
from starwharf.operators.quality import QualityRule, check_tables
from starwharf.plans.audits import orphan_reference_report
from starwharf.sales import ORDERDETAILS, RAW_TABLES
from starwharf.sources.dataset import Dataset
from starwharf.streaming.ingest import SalesFact
from starwharf.warehouse import Warehouse, build_star_table, star
from starwharf.warehouse.refresh import bootstrap_warehouse
from tests.support import assert_rows_equal, get_final_plan, line, make_order


@pytest.fixture
def written(monkeypatch, as_if_large) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet during the test."""
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_dfs


def count_shuffled_rows(*dfs: DataFrame) -> int:
    """Execute the DataFrames and sum the shuffle records written by the exchanges in their final plans."""

    def sum_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    for df in dfs:
        get_final_plan(df)
    return sum(
        sum_shuffle_records(df._jdf.queryExecution().executedPlan()) for df in dfs
    )


def orders(spark, start: int, end: int) -> DataFrame:
    date_exprs = [
        f"date_add('2020-01-01', int(id)) AS {name}"
        for name in ("orderdate", "requireddate", "shippeddate")
    ]
    other_exprs = (
        "'Open' AS status",
        "string(NULL) AS comments",
        "id % 7 AS customernumber",
    )
    return spark.range(start, end, 1, 2).selectExpr(
        "id AS ordernumber", *date_exprs, *other_exprs
    )


def lines(spark, start: int, end: int) -> DataFrame:
    """Generate ten order lines per order."""
    value_exprs = (
        "'P' || n AS productcode",
        "1 AS quantityordered",
        "CAST(2.5 AS decimal(10,2)) AS priceeach",
    )
    exploded_df = orders(spark, start, end).selectExpr(
        "*", "explode(sequence(1, 10)) AS n"
    )
    return exploded_df.selectExpr(
        "ordernumber", *value_exprs, "n AS orderlinenumber", "orderdate"
    )


def load(warehouse: Warehouse, start: int, end: int) -> Warehouse:
    warehouse.raw("orders").append(orders(warehouse.spark, start, end))
    warehouse.raw("orderdetails").append(lines(warehouse.spark, start, end))
    return warehouse


def test_each_fact_build_shuffles_order_lines_about_once(spark, written, monkeypatch):
    monkeypatch.setattr(key_blocks, "FEW_ROWS", 0)
    warehouse = Warehouse(spark)
    for start, end in [(0, 1_000), (1_000, 1_100)]:
        load(warehouse, start, end)
        written.clear()
        assert (
            build_star_table(warehouse, "orders", rules={}).rows_matched == 10 * start
        )
        assert 10 * end < count_shuffled_rows(*written) < 16 * end
        assert warehouse.star("fact_sales").read().count() == 10 * end
    assert build_star_table(warehouse, "orders", rules={}).rows_matched == 11_000


@pytest.mark.parametrize("hot_key_rows", [2, 1_000_000])
def test_sales_rows_match_join_of_cleaned_lines_and_headers(
    spark, odd_dir, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(ordered_join, "HOT_KEY_ROWS", hot_key_rows)
    headers_df, details_df = (
        Dataset(spark, odd_dir)[name] for name in ("raw_orders", "raw_orderdetails")
    )
    expected_df = star.join_order_headers(
        star.clean_orderdetails(details_df), star.clean_orders(headers_df)
    )
    assert_rows_equal(star.sales_rows(headers_df, details_df), expected_df.collect())


def test_ordered_join_matches_left_join_and_splits_hot_key(
    spark, frame, monkeypatch, as_if_large
):
    monkeypatch.setattr(ordered_join, "HOT_KEY_ROWS", 50)
    left_df = spark.range(600).selectExpr(
        "CASE WHEN id < 400 THEN 0 WHEN id < 500 THEN id END AS key", "id"
    )
    right_df = frame(
        "key bigint, name string",
        (0, "a"),
        (0, "b"),
        (400, None),
        (None, "c"),
        (900, "d"),
    )
    joined_df = ordered_join.ordered_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key", "left").collect())
    assert (
        len(
            {
                partition
                for key, partition in joined_df.selectExpr(
                    "key", "spark_partition_id()"
                ).collect()
                if key == 0
            }
        )
        > 1
    )


def test_key_block_diff_separates_unchanged_new_and_changed_blocks(frame, monkeypatch):
    schema = "key bigint, a int, b int"
    unchanged = [(-1, 1, 1), (1, 1, 1), (2, None, None)]
    source_diff = [(64, None, 5), (128, 1, 1)]
    target_diff = [(64, 5, None), (128, 1, 1), (128, 1, 1)]
    source_df = frame(schema, *unchanged, *source_diff, (192, 1, 1))
    target_df = frame(schema, *unchanged, *target_diff, (None, 1, 1), (999, 1, 1))
    diff = key_blocks.diff_by_key_blocks(source_df, target_df, "key")
    assert diff.unchanged == 3
    for actual_df, expected in zip(diff[1:], [[(192, 1, 1)], source_diff, target_diff]):
        assert_rows_equal(actual_df, expected)
    monkeypatch.setattr(key_blocks, "MAX_BLOCKS", 2)
    diff = key_blocks.diff_by_key_blocks(source_df, target_df, "key")
    assert (diff.unchanged, diff.new, diff.rows.count(), diff.stored.count()) == (
        0,
        None,
        6,
        8,
    )


def test_large_table_mode_returns_same_quality_findings(spark, frame):
    invalid_df = frame(
        "a bigint, b bigint",
        (1, 1),
        (1, 1),
        (2, None),
        (2, None),
        (None, 1),
        (None, 1),
        (None, -2),
    )
    df = spark.range(2_000).selectExpr("id DIV 4 AS a", "id % 4 AS b").union(invalid_df)
    rules = {
        "t": [
            QualityRule("filled", "not_null", ("a",)),
            QualityRule("once", "unique", ("a", "b")),
        ]
    }
    findings = check_tables({"t": df}, rules, large=True)
    assert (
        findings
        == check_tables({"t": df}, rules)
        == [("t", "filled", 3, None), ("t", "once", 3, None)]
    )
    assert key_blocks.find_duplicate_candidates(df, ["a", "b"]).count() < 500


@pytest.mark.parametrize("max_blocks", [1, 100])
def test_key_bitmap_filter_is_exact_for_any_block_count(frame, monkeypatch, max_blocks):
    monkeypatch.setattr(key_blocks, "MAX_BLOCKS", max_blocks)
    included_keys = [-(2**63), -64, -1, 0, 63, 2**63 - 1]
    excluded_keys = [None, -65, -2, 1, 31, 64]
    key_filter = key_blocks.KeyBitmapFilter(
        frame("key bigint", *zip([*included_keys, 0, None])), "key"
    )
    assert_rows_equal(
        key_filter.matching(frame("key bigint", *zip(included_keys + excluded_keys))),
        zip(included_keys),
    )


def test_upsert_of_sparse_keys_does_not_shuffle_unaffected_rows(
    spark, written, monkeypatch
):
    monkeypatch.setattr(key_blocks, "FEW_ROWS", 0)
    table = Warehouse(spark).raw("orderdetails")
    details_df = lines(spark, 0, 1_000)
    table.append(details_df.filter("ordernumber % 20 > 0"))
    batch_df = details_df.filter("ordernumber % 20 = 0 OR ordernumber = 7")
    written.clear()
    assert table.upsert(batch_df, ORDERDETAILS.keys).count == 10
    assert count_shuffled_rows(*written) < 3 * batch_df.count()
    assert_rows_equal(table.read(), details_df.collect())


def test_bootstrap_shuffles_order_lines_once_per_zone(spark, empty_dir, written):
    raw_tables = {name: Dataset(spark, empty_dir)[f"raw_{name}"] for name in RAW_TABLES}
    bootstrap_warehouse(
        Warehouse(spark),
        raw_tables
        | {"orders": orders(spark, 0, 100), "orderdetails": lines(spark, 0, 100)},
        None,
    )
    assert count_shuffled_rows(*written) == 2 * 1_100


def test_recommendations_shuffle_fewer_rows_than_purchases_times_rules(
    spark, make_dataset, written, monkeypatch
):
    """Two customers each buy products 0 to 99 in a single order, one buys two products and the rest buy one each."""
    monkeypatch.setattr(recommendations, "_BUSY_CUSTOMER", 1, raising=False)
    purchases = [range(100), range(100), [0, 1], *([n % 100] for n in range(3_000))]
    headers = [
        make_order(number, 1, customer=number) for number in range(len(purchases))
    ]
    details = [
        (n, f"P{item:02d}", *line(n)[2:])
        for n, items in enumerate(purchases)
        for item in items
    ]
    data_dir = make_dataset(src_orders=headers, src_orderdetails=details)
    result_df = recommendations.product_recommendations(spark, data_dir, count=2)
    expected_codes = [
        [f"P{item:02d}" for item in range(4) if item not in items][:2]
        for items in purchases
    ]
    assert_rows_equal(
        result_df,
        [
            (n, rank, code)
            for n, codes in enumerate(expected_codes)
            for rank, code in enumerate(codes, 1)
        ],
    )
    assert (
        count_shuffled_rows(
            *(df for df in written if "recommendation_no" in df.columns)
        )
        < len(details) * 99 / 5
    )


def test_orphans_are_counted_without_join_or_sort(spark, make_dataset):
    details = [(*line(number), None) for number in (1, 2, 2, None)]
    data_dir = make_dataset(
        raw_orders=[make_order(1, 1), make_order(1, 2), make_order(None, 1)],
        raw_orderdetails=details,
    )
    report_df = orphan_reference_report(spark, data_dir)
    assert_rows_equal(
        report_df,
        [("line_order", "2", 2), ("line_product", "P1", 4), ("order_customer", "1", 3)],
    )
    assert not any(
        operator in get_final_plan(report_df) for operator in ("Join", "Sort")
    )


@pytest.mark.parametrize(("slots", "pairs_kept"), [(2**20, 1), (1, 201)])
def test_pairs_that_cannot_reach_min_support_are_pruned_before_wide_basket_lookup(
    frame, written, monkeypatch, slots, pairs_kept
):
    monkeypatch.setattr(baskets, "_ITEM_SLOTS", slots, raising=False)
    wide_basket_rows = [(basket, item) for basket in (-1, -2) for item in range(10)]
    rare_pair_rows = [
        (basket, item) for basket in range(100, 300) for item in (1, basket)
    ]
    basket_items_df = frame(
        "basket int, item int", *wide_basket_rows, *rare_pair_rows, (0, 1), (0, 2)
    )
    assert_rows_equal(
        baskets.frequent_pairs(basket_items_df, min_baskets=3, narrow=4), [(1, 2, 3)]
    )
    assert max(df.count() for df in written if "item_a" in df.columns) == pairs_kept


def test_selecting_changed_orders_adds_no_shuffle(spark, written):
    warehouse = load(Warehouse(spark), 0, 500)
    written.clear()
    star.update_fact(warehouse)
    assert count_shuffled_rows(*written) < 7_000
    assert warehouse.star("fact_sales").read().count() == 5_000


def test_extract_shuffles_only_order_lines_in_load_window(
    spark, make_dataset, as_if_large
):
    headers = [make_order(number, 1 if number % 100 else 2) for number in range(1_000)]
    source = Dataset(
        spark,
        make_dataset(
            src_orders=headers, src_orderdetails=list(map(line, range(1_200)))
        ),
    )
    batch_df = source.extract("orderdetails", LoadWindow("orderdate", "2024-01-01"))
    assert count_shuffled_rows(batch_df) == 20
    assert_rows_equal(batch_df.select("ordernumber"), zip(range(0, 1_000, 100)))


def test_micro_batch_shuffles_written_fact_rows_once(spark, written):
    job = SalesFact(spark)
    headers_df = orders(spark, 0, 200)
    details_df = lines(spark, 0, 200).drop("orderdate")
    job.apply(
        job.prepare(
            headers_df.filter("ordernumber % 2 = 0"),
            details_df.filter("orderlinenumber <= 5"),
        ),
        0,
    )
    job.apply(
        job.prepare(
            headers_df.filter("ordernumber % 2 = 1"),
            details_df.filter("orderlinenumber > 5"),
        ),
        1,
    )
    assert count_shuffled_rows(written[-1]) == 2_000 + 300
    assert_rows_equal(
        job.read(),
        star.join_order_headers(star.with_line_total(details_df), headers_df).collect(),
    )
