"""Corpus pipeline: quality filtering, near-duplicate removal, benchmark decontamination and tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
are filters that preserve every input column, including extra columns with any name. Rows are evaluated on
their full text, so null and duplicate ids are safe. All five stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from starwharf.llm.decontamination import drop_contaminated
from starwharf.llm.jaccard_join import JaccardJoin
from starwharf.llm.quality_classifier import keep_good_documents
from starwharf.llm.quality_rules import keep_by_rules
from starwharf.llm.sentence_pieces import encode_pieces
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import materialize


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the classifier. Texts with no words are always dropped, even without labels."""
    return keep_good_documents(docs, Dataset(spark, sf_dir)["labels"])


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short or repetitive documents, and those that fail the quality rules fitted on this input."""
    return keep_by_rules(docs, Dataset(spark, sf_dir)["labels"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate cluster, and deduplicate identical rows."""
    return JaccardJoin(docs).one_per_component()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts with no words are kept."""
    return drop_contaminated(docs, Dataset(spark, sf_dir)["benchmark"])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into (doc_id, ids, n_pieces, round_trip). Null or empty text yields no token ids."""
    return encode_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    docs = Dataset(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
