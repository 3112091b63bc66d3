from bisect import bisect_left, bisect_right

import pytest

from starwharf.plans.estimates import (
    approx_distinct_buyers,
    approx_hot_keys,
    approx_line_value_quantiles,
)
from tests.support import connect_duckdb

ENRICHED_LINES = "src_orderdetails JOIN src_orders USING (ordernumber) LEFT JOIN src_products USING (productcode)"


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_buyer_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = (
        connect_duckdb(data_dir)
        .sql(
            f"""WITH b AS (SELECT DISTINCT productline, date_trunc('month', orderdate)::date AS m, customernumber
                       FROM {ENRICHED_LINES})
            SELECT g.productline, g.m, count(*) FILTER (b.m = g.m), count(DISTINCT customernumber)
            FROM (SELECT DISTINCT productline, m FROM b) g
            JOIN b ON b.productline IS NOT DISTINCT FROM g.productline
                      AND date_diff('month', b.m, g.m) BETWEEN 0 AND 11
            GROUP BY ALL"""
        )
        .fetchall()
    )
    estimates = {
        row[:2]: row[2:] for row in approx_distinct_buyers(spark, data_dir).collect()
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05) for row in exact_counts
    }


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        f"SELECT productline, year(orderdate), list(quantityordered * priceeach) FROM {ENRICHED_LINES} GROUP BY ALL"
    )
    values_by_group = {
        (product_line, year): sorted(values)
        for product_line, year, values in groups.fetchall()
    }
    estimates = approx_line_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(values_by_group)
    for product_line, year, percentile, count, value in estimates:
        assert count == len(values_by_group[product_line, year])
        assert value in values_by_group[product_line, year]
        assert (
            bisect_left(values_by_group[product_line, year], value)
            <= count * (percentile + 0.5) / 100 + 1
        )
        assert (
            bisect_right(values_by_group[product_line, year], value)
            >= count * (percentile - 0.5) / 100 - 1
        )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, make_dataset
):
    customers = [*[-1] * 200, *range(99_502), *[-2] * 99, *[-3] * 199]
    data_dir = make_dataset(
        raw_orders=[(*[None] * 6, customer) for customer in customers]
    )
    estimates = dict(
        approx_hot_keys(spark, data_dir).select("key_text", "estimated_rows").collect()
    )
    assert estimates == {
        "-1": pytest.approx(200, abs=40),
        "-3": pytest.approx(199, abs=40),
    }


def test_sketch_capacity_grows_for_lower_frequency_threshold(spark, make_dataset):
    data_dir = make_dataset(
        raw_orders=[(*[None] * 6, customer) for customer in [*[-1] * 9, *range(50_000)]]
    )
    assert dict(
        approx_hot_keys(spark, data_dir, 0.0001)
        .select("key_text", "estimated_rows")
        .collect()
    ) == {"-1": 9}


def test_all_hot_keys_are_reported_with_counts_within_tolerance(spark, data_dir):
    exact_counts = (
        connect_duckdb(data_dir)
        .sql("""SELECT name, key, count(*), sum(count(*)) OVER (PARTITION BY name)
           FROM (SELECT 'productcode' AS name, productcode AS key FROM raw_orderdetails
                 UNION ALL SELECT 'customernumber', customernumber::varchar FROM raw_orders)
           WHERE key IS NOT NULL GROUP BY 1, 2""")
        .fetchall()
    )
    estimates = {row[:2]: row[2:] for row in approx_hot_keys(spark, data_dir).collect()}
    for column, key, row_count, total in exact_counts:
        if (column, key) in estimates:
            assert row_count >= total / 1000
            assert estimates.pop((column, key)) == (
                pytest.approx(row_count, abs=total / 1000),
                total,
            )
        else:
            assert row_count < total / 500
    assert estimates == {}
