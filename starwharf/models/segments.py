"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starwharf.models.store import ModelStore
from starwharf.plans.customer_reports import get_customer_activity
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import materialize_and_measure

CLUSTER_FEATURES = {
    name: f"log1p(greatest({name}, 0))"
    for name in ("recency_days", "order_count", "revenue")
}


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each customer with purchases to a k-means segment, numbered from 0.

    Features are log-transformed and standardised so that the largest customers do not dominate the clustering.
    The saved model includes the scaler and the cluster centres. Reports within-cluster variance as a fraction
    of total variance.
    """
    feature_struct = f"struct({', '.join(CLUSTER_FEATURES.values())})"
    customers, customer_count, all_identical = materialize_and_measure(
        get_customer_activity(Dataset(spark, data_dir)),
        count("*"),
        F.expr(f"min({feature_struct}) <=> max({feature_struct})"),
    )
    if all_identical:
        return customers.withColumn("segment", lit(0))
    log_exprs = ", ".join(
        f"{expr} AS log_{name}" for name, expr in CLUSTER_FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in CLUSTER_FEATURES], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=segments, predictionCol="segment", seed=seed, maxIter=30, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(customers)
    store = ModelStore(spark, out_dir)
    store.save(model)
    *_, scaler, kmeans = model.stages
    total_sum_squares = (customer_count - 1) * scaler.std.numNonzeros()
    store.report(
        unexplained_variance=(
            kmeans.summary.trainingCost / total_sum_squares
            if total_sum_squares
            else 0.0
        )
    )
    return model.transform(customers).select(*customers.columns, "segment")
