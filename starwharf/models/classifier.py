"""Logistic regression on named feature columns, with evaluation metrics for its predicted probabilities."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, floor, var_pop

from starwharf.session import create_small_df

# Feature hashing fixes the number of model weights regardless of categorical cardinality.
_NUM_HASHED_FEATURES = 1 << 14

_SCORE_BINS = 10_000


def fit_classifier(train_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a classifier for the boolean `label` column. String features are categorical; the rest are numeric.

    Duplicate examples are aggregated into one weighted row, so they add no cost to the solver's iterations.
    One example per label with null features acts as a prior, which keeps the fit well defined on any input.
    """
    weighted = train_df.groupBy(*feature_cols, col("label").cast("double")).count()
    prior = create_small_df(
        train_df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        weighted.unionByName(prior, allowMissingColumns=True)
    )


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def roc_auc(scored: DataFrame, probability_col: str) -> float | None:
    """Compute ROC AUC: the probability that a positive scores above a negative, with ties counting half.

    Uses a histogram of the probabilities. Returns None unless `label` contains both classes.
    """
    bins = scored.groupBy(floor(col(probability_col) * _SCORE_BINS))
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(
        bins.agg(count_if("label"), count_if(~col("label"))).collect()
    ):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def brier_scores(scored: DataFrame, probability_col: str) -> dict[str, float | None]:
    """Compute the mean squared error against `label` for the predictions and for the best constant baseline."""
    label = col("label").cast("double")
    errors = scored.agg(
        avg((col(probability_col) - label) ** 2).alias("squared_error"),
        var_pop(label).alias("constant_squared_error"),
    )
    return errors.first().asDict()
