"""Jobs that run the operators on a data directory containing `documents`, `labels`, `benchmark` and `pages`."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from starwharf.llm.decontamination import find_contamination
from starwharf.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_landmarks,
)
from starwharf.llm.jaccard_join import JaccardJoin
from starwharf.llm.lm_scoring import train_language_model
from starwharf.llm.quality_classifier import score_quality
from starwharf.llm.quality_rules import judge_by_rules
from starwharf.llm.sentence_pieces import encode_pieces
from starwharf.llm.sharding import ShardedCorpus, record_size
from starwharf.llm.token_output import read_token_ids, write_token_ids
from starwharf.sources.dataset import Dataset
from starwharf.sources.scratch import scratch_dir

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_EACH_WORD_SQL = "len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word"

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT node, string_agg(word, ' ') OVER five AS shingle FROM (SELECT node, {_EACH_WORD_SQL} FROM texts)
    WINDOW five AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS MATERIALIZED (
    SELECT node, shingle, count(*) OVER (PARTITION BY node) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.node AS a, b.node AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (node, doc_id) AS (
    SELECT node, doc_id FROM texts UNION SELECT b, doc_id FROM reached JOIN links ON node = a
)
SELECT doc_id, (SELECT count(*) FROM sized WHERE node = texts.node) AS n_shingles,
    (SELECT min(reached.doc_id) FROM reached WHERE node = texts.node) AS component_id
FROM texts"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin(Dataset(spark, data_dir)["documents"]).components()


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and use it to score each document."""
    docs = Dataset(spark, data_dir)["documents"]
    return train_language_model(docs).score(docs)


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that it decodes to the same text."""
    return encode_pieces(Dataset(spark, data_dir)["documents"], model_path)


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 40
) -> DataFrame:
    """Write the documents to shards of nearly equal byte size and return each document's shard and position."""
    corpus = ShardedCorpus(spark, out_dir or scratch_dir(spark, "shards"))
    return corpus.write(Dataset(spark, data_dir)["documents"], n_shards).select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_id_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, end_id: int = 0
) -> DataFrame:
    """Write all token ids as compressed byte planes, then read them back and return a summary per document."""
    out_dir = out_dir or scratch_dir(spark, "tokens")
    write_token_ids(Dataset(spark, data_dir)["documents"], out_dir, end_id)
    return read_token_ids(spark, out_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a discriminant classifier fitted to the labels."""
    dataset = Dataset(spark, data_dir)
    return score_quality(dataset["documents"], dataset["labels"])


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base quality rules and rules learned from the labels."""
    dataset = Dataset(spark, data_dir)
    return judge_by_rules(dataset["documents"], dataset["labels"])


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a model trained on pages with article or main landmarks."""
    pages = Dataset(spark, data_dir)["pages"]
    extracted = extract_main_text(pages, fit_extractor(label_by_landmarks(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_PASSAGE_SQL = """string_agg(word, ' ') OVER (
    PARTITION BY row_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item_id, {_PASSAGE_SQL} FROM (SELECT row_no, item_id, width, {_EACH_WORD_SQL} FROM items)
    QUALIFY place + width - 1 <= n_words
), text_windows AS (
    SELECT row_no, place, width, {_PASSAGE_SQL}
    FROM (SELECT row_no, {_EACH_WORD_SQL} FROM texts) JOIN (SELECT DISTINCT width FROM items) ON width <= n_words
    QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM text_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark and which items it matches."""
    dataset = Dataset(spark, data_dir)
    n_matched_words = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return find_contamination(dataset["documents"], dataset["benchmark"]).select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(array_sort(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )
