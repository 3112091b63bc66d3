"""Evaluate each model on held-out data, computing metrics independently of the model's own report."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from starwharf.models.churn import customer_churn_model
from starwharf.models.forecast import product_demand_forecast
from starwharf.models.late_shipment import late_shipment_model
from starwharf.models.productline import classify_leave_one_out, productline_suggestion
from starwharf.models.recommendations import product_recommendations
from starwharf.models.segments import customer_segments
from starwharf.models.store import ModelStore
from starwharf.plans.customer_reports import CUSTOMER_ACTIVITY_SQL
from starwharf.plans.sql_parts import ORDER_LINES
from starwharf.sources.dataset import RAW_ZONE_WATERMARK
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    fetch_one_row,
)


def query_model_result(data_dir: str, result_df, query: str) -> list[tuple]:
    """Run a DuckDB query over the dataset's tables, with the model output registered as `result`."""
    connection = connect_duckdb(data_dir)
    connection.register("result", result_df.toArrow())
    return connection.sql(query).fetchall()


def test_late_orders_score_higher_than_on_time_orders(spark, sample_dir, tmp_path):
    scores_df = late_shipment_model(spark, sample_dir, str(tmp_path))
    [(auc,)] = query_model_result(
        sample_dir,
        scores_df,
        """WITH s AS (SELECT late_probability AS p, shippeddate > requireddate AS late
                      FROM result JOIN src_orders USING (ordernumber))
           SELECT avg((1 + sign(a.p - b.p)) / 2) FROM s a JOIN s b ON a.late > b.late""",
    )
    assert auc > 0.85
    assert ModelStore(spark, str(tmp_path)).last_report()[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.001)


def test_churn_model_beats_constant_baseline(spark, sample_dir, tmp_path):
    [(mse, baseline_mse)] = query_model_result(
        sample_dir,
        customer_churn_model(spark, sample_dir, str(tmp_path)),
        f"""SELECT avg((churn_probability - gone) ** 2), var_pop(gone)
            FROM (SELECT *, (customernumber NOT IN (SELECT customernumber FROM src_orders
                             WHERE orderdate - DATE '{RAW_ZONE_WATERMARK}' BETWEEN 1 AND 180))::int AS gone
                  FROM result)""",
    )
    assert mse < 0.6 * baseline_mse
    assert ModelStore(spark, str(tmp_path)).last_report()[
        "squared_error"
    ] == pytest.approx(mse)


def test_forecast_beats_naive_baseline(spark, large_sample_dir, tmp_path):
    [(absolute_error, baseline_error, baseline_mismatches)] = query_model_result(
        large_sample_dir,
        product_demand_forecast(spark, large_sample_dir, str(tmp_path)),
        f"""WITH m AS (SELECT productcode AS code, date_trunc('month', orderdate) AS month,
                              sum(quantityordered) AS units FROM {ORDER_LINES} GROUP BY ALL)
            SELECT sum(abs(forecast_units - coalesce(m.units, 0))), sum(abs(september_units - coalesce(m.units, 0))),
                   count(*) FILTER (september_units <> coalesce(s.units, 0))
            FROM result LEFT JOIN m ON m.code = productcode AND m.month = forecast_month
            LEFT JOIN m s ON s.code = productcode AND s.month = '2024-09-01'""",
    )
    assert absolute_error < 0.8 * baseline_error
    assert baseline_mismatches == 0
    assert ModelStore(spark, str(tmp_path)).last_report()[
        "absolute_error"
    ] == pytest.approx(absolute_error)


def test_recommendations_beat_best_seller_baseline(spark, large_sample_dir, tmp_path):
    [(hits, best_seller_hits)] = query_model_result(
        large_sample_dir,
        product_recommendations(spark, large_sample_dir, str(tmp_path)),
        f"""WITH owned AS (SELECT DISTINCT customernumber, productcode FROM {ORDER_LINES}
                           WHERE orderdate <= '{RAW_ZONE_WATERMARK}'),
            later AS (FROM {ORDER_LINES} WHERE orderdate > '{RAW_ZONE_WATERMARK}'),
            offers AS (FROM (SELECT DISTINCT customernumber FROM owned),
                            (SELECT productcode, count(*) AS buyers FROM owned GROUP BY ALL)),
            best AS (FROM offers ANTI JOIN owned USING (customernumber, productcode)
                     QUALIFY row_number() OVER (PARTITION BY customernumber ORDER BY buyers DESC, productcode) <= 10)
            SELECT (SELECT count(DISTINCT customernumber) FROM result JOIN later USING (customernumber, productcode)),
                   (SELECT count(DISTINCT customernumber) FROM best JOIN later USING (customernumber, productcode))""",
    )
    assert hits > 1.4 * best_seller_hits
    assert ModelStore(spark, str(tmp_path)).last_report() == {
        "hits": hits,
        "best_seller_hits": best_seller_hits,
    }


@pytest.mark.parametrize("count", [2, 10])
def test_each_customer_is_recommended_unpurchased_products_up_to_count(
    spark, odd_dir, count
):
    purchased = defaultdict(set)
    recommended = defaultdict(dict)
    purchases_sql = f"SELECT customernumber, productcode FROM {ORDER_LINES} WHERE orderdate <= '{RAW_ZONE_WATERMARK}'"
    for customer, product in connect_duckdb(odd_dir).sql(purchases_sql).fetchall():
        purchased[customer].add(product)
    for customer, rank, product in product_recommendations(
        spark, odd_dir, count=count
    ).collect():
        recommended[customer][product] = rank
    assert recommended and set(recommended) <= set(purchased)
    for customer, products in purchased.items():
        candidates = set().union(*purchased.values()) - products
        assert set(recommended[customer]) <= candidates
        assert sorted(recommended[customer].values()) == list(
            range(1, min(count, len(candidates)) + 1)
        )


def test_segments_explain_most_of_the_variance(spark, sample_dir, tmp_path):
    result_df = customer_segments(spark, sample_dir, str(tmp_path))
    assert_matches_sql(result_df.drop("segment"), CUSTOMER_ACTIVITY_SQL, sample_dir)
    rows = np.array(result_df.collect(), dtype=float)
    features, segments = np.log1p(rows[:, 1:4].clip(0)), rows[:, 4]
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == {0, 1, 2, 3, 4}
    within_cluster_sse = sum(
        features[segments == n].var(0).sum() * (segments == n).sum() for n in range(5)
    )
    assert within_cluster_sse < 0.32 * (features**2).sum()
    rescored_df = (
        ModelStore(spark, str(tmp_path)).load().transform(result_df.drop("segment"))
    )
    assert_rows_equal(rescored_df.select(result_df.columns), result_df.collect())


def test_most_suggested_product_lines_match_existing_labels(spark, large_sample_dir):
    assert (
        productline_suggestion(spark, large_sample_dir)
        .selectExpr("avg(int(agrees))")
        .first()[0]
        > 0.85
    )


def test_leave_one_out_prediction_ignores_own_label(frame):
    training_rows = [(1, "boat", "Keel, mast"), (2, "boat", "keel"), (3, "boat", "")]
    training_rows += [(4, "tram", "RAIL wire"), (5, "tram", "rail")]
    for label in ("boat", "tram", "only mine"):
        documents_df = frame(
            "id int, label string, text string",
            *training_rows,
            (6, label, "unheard-of rail"),
        )
        assert_rows_equal(
            classify_leave_one_out(documents_df).filter("id = 6").select("predicted"),
            [("tram",)],
        )


@pytest.mark.parametrize(
    ("job", "cut_off"),
    [
        (customer_churn_model, RAW_ZONE_WATERMARK),
        (product_recommendations, RAW_ZONE_WATERMARK),
        (product_demand_forecast, date(2024, 9, 30)),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, odd_dir, make_dataset, job, cut_off
):
    tables = make_edge_case_tables()
    tables["src_orders"] = [
        order for order in tables["src_orders"] if order[1] <= cut_off
    ]
    assert_rows_equal(job(spark, odd_dir), job(spark, make_dataset(**tables)).collect())


@pytest.mark.parametrize(
    ("job", "is_answered", "subjects"),
    [
        (
            late_shipment_model,
            "late_probability BETWEEN 0 AND 1",
            f"src_orders WHERE orderdate > '{RAW_ZONE_WATERMARK}'",
        ),
        (
            product_demand_forecast,
            "forecast_units BETWEEN 0 AND 1e9",
            "src_products, range(3)",
        ),
        (productline_suggestion, "suggested_line IS NOT NULL", "src_products"),
        (
            customer_segments,
            "segment BETWEEN 0 AND 4",
            "(SELECT DISTINCT customernumber FROM src_orders)",
        ),
    ],
)
def test_all_edge_case_rows_get_valid_predictions(
    spark, odd_dir, job, is_answered, subjects
):
    (expected_count,) = fetch_one_row(odd_dir, f"SELECT count(*) FROM {subjects}")
    assert job(spark, odd_dir).filter(is_answered).count() == expected_count


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (late_shipment_model, 2),
        (customer_churn_model, 0),
        (product_demand_forecast, 3),
        (product_recommendations, 0),
        (customer_segments, 2),
        (productline_suggestion, 1),
    ],
)
def test_models_handle_insufficient_training_data(
    spark, make_dataset, empty_dir, job, rows
):
    order_date = date(2024, 12, 1)
    orders = [
        (number, order_date, order_date, None, "Open", None, number)
        for number in (1, 2)
    ]
    minimal_dir = make_dataset(
        src_orders=orders, src_products=make_edge_case_tables()["src_products"][:1]
    )
    assert job(spark, minimal_dir).dropna().count() == rows
    assert job(spark, empty_dir).collect() == []
