"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col

from starwharf.operators.joins import as_of_join, lookup_join
from starwharf.operators.upsert import upsert
from starwharf.plans import landing, loads, sales_reports, star
from starwharf.sources.scratch import materialize
from starwharf.streaming.job import StreamJob
from starwharf.streaming.replay import replay
from tests.support import get_final_plan


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and lower the AQE thresholds to treat that as skew."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    return materialize(
        spark.range(0, 30_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS n"
        )
    )


def test_lookup_join_on_aggregate_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_final_plan(skewed.join(counts_df, "key", "left"))
    assert "skew=true" in get_final_plan(
        lookup_join(skewed, counts_df, ["key"]).groupBy("key").max("count", "n")
    )


def test_upsert_splits_hot_key_in_target(spark, skewed):
    assert "skew=true" in get_final_plan(
        upsert(skewed, spark.range(100).selectExpr("id AS key", "id AS n"), ["key"])
    )


def test_merge_scans_and_shuffles_target_once(spark, sample_dir, as_if_large):
    plan = get_final_plan(loads.merge_raw_orderdetails(spark, sample_dir))
    above_target_scan, _ = plan.split("raw_orderdetails.parquet")
    assert above_target_scan.count("Exchange") == 1


def test_header_join_has_at_most_three_shuffles_and_pushes_key_filter_to_both_scans(
    spark, sample_dir, as_if_large
):
    plan = get_final_plan(
        star.join_order_headers(spark, sample_dir).filter("ordernumber > 12345")
    )
    assert plan.count("Exchange") <= 3
    assert plan.count("GreaterThan(ordernumber,12345)") == 2


def test_as_of_join_splits_hot_key(spark, skewed):
    versions_df = spark.range(100).select(
        (col("id") % 10).alias("key"), col("id").alias("since")
    )
    assert "skew=true" in get_final_plan(
        as_of_join(skewed, versions_df, "key", at="n", since="since")
    )


def test_reports_prune_unused_columns(spark, sample_dir):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (\S+)",
            get_final_plan(sales_reports.revenue_cube(spark, sample_dir)),
        )
    )
    assert "country" in read_schemas
    assert not re.search("comments|productdescription|phone|status", read_schemas)


def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, sample_dir
):
    _, below_shuffle = get_final_plan(star.clean_orderdetails(spark, sample_dir)).split(
        "Exchange"
    )
    assert "partial_min" in below_shuffle


@pytest.mark.parametrize(
    "job", [landing.landing_preview, sales_reports.top_products_per_line]
)
def test_top_n_uses_partial_window_group_limit(spark, sample_dir, job):
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(job(spark, sample_dir))
    )


def test_micro_batches_use_adaptive_query_execution(spark):
    plans = []

    class PlanCaptureJob(StreamJob):
        def apply(self, batch_df, batch_id):
            plans.append(get_final_plan(batch_df.distinct()))

        def read(self):
            return None

    replay(PlanCaptureJob(spark), spark.range(100))
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True] * 3
