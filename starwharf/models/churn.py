"""Churn prediction: identify customers who will place no order in the next six months."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit

from starwharf.models.classifier import fit_classifier, brier_scores, with_probability
from starwharf.models.store import ModelStore
from starwharf.sources.dataset import RAW_ZONE_WATERMARK, Dataset

HORIZON_DAYS = 180

FEATURES = {
    "log_recency": "log1p(recency_days)",
    "log_orders": "log(order_count)",
    "log_recent_orders": "log1p(recent_orders)",
    "log_tenure": "log1p(tenure_days)",
    # Expected number of orders since the customer's last order, at their historical order rate.
    "log_orders_missed": "log1p(recency_days * order_count / (tenure_days - recency_days + 90))",
    # Dates in the same season share a weight, since peak season brings back occasional buyers.
    "season": "string(quarter(as_of - 45))",
}


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = RAW_ZONE_WATERMARK,
) -> DataFrame:
    """Train and save a churn model on data up to the cut-off, and score every customer who ordered by then.

    Training examples are customer snapshots from earlier dates, whose labels are known by the cut-off.
    Reports the Brier score for the six months after the cut-off.
    """
    orders = Dataset(spark, data_dir)["src_orders"]
    store = ModelStore(spark, out_dir)
    training_dates = [cut_off - timedelta(days=days) for days in (183, 365, 548)]
    train_df = _build_customer_features(
        orders.filter(col("orderdate") <= cut_off), training_dates
    )
    store.save(fit_classifier(train_df, list(FEATURES)))
    scored = with_probability(
        store.load(), _build_customer_features(orders, [cut_off]), "churn_probability"
    )
    store.report(**brier_scores(scored, "churn_probability"))
    return scored.select(
        "customernumber", "order_count", "recency_days", "churn_probability"
    )


def _build_customer_features(
    orders: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build point-in-time features per customer and as-of date. Only the label uses later orders."""
    return (
        orders.withColumn("as_of", explode(lit(list(as_of_dates))))
        .withColumn("age", datediff("as_of", "orderdate"))
        .groupBy("customernumber", "as_of")
        .agg(
            F.expr("count_if(age >= 0) AS order_count"),
            F.expr(f"count_if(age BETWEEN 0 AND {HORIZON_DAYS}) AS recent_orders"),
            F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr(f"count_if(age BETWEEN -{HORIZON_DAYS} AND -1) = 0 AS label"),
        )
        .filter("order_count > 0")
        .withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
    )
