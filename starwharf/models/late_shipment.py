"""Late shipment prediction: estimate at order time whether an order will ship after its required date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starwharf.models.classifier import fit_classifier, roc_auc, with_probability
from starwharf.models.store import ModelStore
from starwharf.sources.dataset import RAW_ZONE_WATERMARK, Dataset

# All features are available at order time: destination, seasonality and allowed lead time.
FEATURES = {
    "destination": "lower(trim(country))",
    "season": "string(month(orderdate))",
    "log_days_allowed": "log1p(greatest(datediff(requireddate, orderdate), 0))",
}


def late_shipment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_off: date = RAW_ZONE_WATERMARK,
) -> DataFrame:
    """Train and save a model on orders placed and shipped by the cut-off, then score orders placed after it.

    Reports ROC AUC on the scored orders that have shipped.
    """
    dataset = Dataset(spark, data_dir)
    store = ModelStore(spark, out_dir)
    orders = (
        dataset["src_orders"]
        .join(dataset["src_customers"], "customernumber", "left")
        .withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
        .withColumn("label", col("shippeddate") > col("requireddate"))
    )
    train_df = orders.filter(
        (col("orderdate") <= cut_off) & (col("shippeddate") <= cut_off)
    )
    store.save(fit_classifier(train_df, list(FEATURES)))
    scored = with_probability(
        store.load(), orders.filter(col("orderdate") > cut_off), "late_probability"
    )
    store.report(area_under_roc=roc_auc(scored, "late_probability"))
    return scored.select("ordernumber", "late_probability")
