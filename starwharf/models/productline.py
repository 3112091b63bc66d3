"""Product line classification from descriptions, used to detect miscategorised products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from starwharf.operators.joins import lookup_join
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import materialize, scratch_dir
from starwharf.sources.table import StoredTable

WORD = r"[\p{L}\p{N}]+"

# Additive smoothing, so that a single unseen word does not give a label zero probability.
SMOOTHING = 0.5

AGREEMENT_SCHEMA = "productline string, product_count bigint, agreement double"


def productline_suggestion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each product's assigned line and the line predicted by a model trained on all other descriptions.

    Writes the agreement rate per product line to a table in `out_dir`.
    """
    products = Dataset(spark, data_dir)["src_products"]
    documents = products.selectExpr(
        "productcode AS id", "productline AS label", "productdescription AS text"
    )
    suggestions = classify_leave_one_out(documents).toDF(
        "productcode", "productline", "suggested_line"
    )
    suggestions = materialize(
        suggestions.withColumn("agrees", expr("productline = suggested_line"))
    )
    agreement = suggestions.groupBy("productline").agg(
        count("*").alias("product_count"),
        avg(col("agrees").cast("int")).alias("agreement"),
    )
    StoredTable(
        spark, out_dir or scratch_dir(spark, "agreement"), AGREEMENT_SCHEMA
    ).replace(agreement)
    return suggestions


def classify_leave_one_out(documents: DataFrame) -> DataFrame:
    """Return (id, label, predicted) for documents (id, label, text), using naive Bayes on their distinct words.

    The model consists only of counts, so subtracting a document's own counts is equivalent to training on all
    other documents. This gives exact leave-one-out predictions in a single pass, without label leakage.
    """
    # Append an empty token to every document. Its counts are the class sizes, and it makes every label a candidate.
    words = array_distinct(regexp_extract_all(lower("text"), lit(WORD), 0))
    tokens = materialize(
        documents.withColumn("words", words).selectExpr(
            "id",
            "label",
            "size(words) AS length",
            "explode(array_append(words, '')) AS word",
        )
    )
    word_counts = materialize(
        tokens.groupBy("word", col("label").alias("candidate")).count()
    )
    class_sizes = word_counts.groupBy("candidate").agg(
        expr("sum(IF(word = '', count, 0)) AS texts"),
        expr("sum(IF(word = '', 0, count)) AS words"),
    )

    own_count = (col("candidate") == col("label")).cast("int")
    doc_length = col("length")
    word_evidence = when(
        col("word") != "", log1p((col("count") - own_count) / SMOOTHING)
    ).otherwise(0)
    evidence = (
        tokens.join(word_counts, "word")
        .groupBy("id", "label", "length", "candidate")
        .agg(F.sum(word_evidence).alias("evidence"))
    )
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    log_denominator = log(
        (col("words") - own_count * doc_length) / SMOOTHING + vocab_size
    )
    score = (
        log(col("texts") - own_count) + col("evidence") - doc_length * log_denominator
    )
    return (
        lookup_join(evidence, class_sizes, ["candidate"], "inner")
        .withColumn("score", F.round(score, 9))
        .groupBy("id", "label")
        .agg(F.max(struct("score", "candidate"))["candidate"].alias("predicted"))
    )
