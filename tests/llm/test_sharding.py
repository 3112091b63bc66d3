from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starwharf.llm.sharding import ShardedCorpus, rebalance, record_size
from tests.llm.corpora import DOCS_SCHEMA, make_edge_case_documents, make_prose
from tests.support import assert_rows_equal

SLOT_BYTES = np.random.default_rng(0).integers(0, 1000, 4096).tolist()


def assert_contiguous_positions(df) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in df.select("shard", "position").collect():
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize(
    ("n_shards", "most_moved"), [(40, 0.005), (41, 0.03), (39, 0.03), (80, 0.51)]
)
def test_rebalance_keeps_data_movement_near_minimum(n_shards, most_moved):
    before = rebalance([-1] * 4096, SLOT_BYTES, 40)
    after = rebalance(before, SLOT_BYTES, n_shards)
    shard_sizes = np.bincount(after, SLOT_BYTES)
    assert len(shard_sizes) == n_shards
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(SLOT_BYTES)
    assert np.dot(np.not_equal(before, after), SLOT_BYTES) <= most_moved * sum(
        SLOT_BYTES
    )


def test_balances_duplicate_texts_and_rewrite_preserves_most_shard_assignments(
    spark, frame, tmp_path, as_if_large
):
    rng = Random(0)
    duplicate_text = make_prose(rng, 50)
    docs = frame(
        DOCS_SCHEMA,
        *(
            (n, make_prose(rng, rng.randint(1, 100)) if n % 3 else duplicate_text)
            for n in range(3000)
        ),
    )
    v1_df = ShardedCorpus(spark, tmp_path, n_slots=2048).write(docs, 8)
    shard_sizes = [
        size
        for _, size in v1_df.withColumn("size", record_size())
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert len(shard_sizes) == 8
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert_contiguous_positions(v1_df)

    reopened = ShardedCorpus(spark, tmp_path)
    v2_df = reopened.write(docs, 9)
    assert (reopened.slot_map().version, len(reopened.slot_map().shards)) == (2, 2048)
    assert v1_df.join(v2_df, ["doc_id", "virtual_slot", "shard"]).count() > 0.7 * 3000
    assert_rows_equal(
        docs.select("doc_id", reopened.slot_map(1).shard()),
        v1_df.select("doc_id", "shard").collect(),
    )


def test_reshard_updates_only_slot_map_and_supports_single_shard_reads(
    spark, frame, tmp_path, as_if_large
):
    rows = [(n, f"text {n}") for n in range(2000)]
    corpus = ShardedCorpus(spark, tmp_path, n_slots=1024)
    before = corpus.write(frame(DOCS_SCHEMA, *rows), 4).collect()
    files = set(tmp_path.rglob("*.parquet"))
    assert corpus.reshard(5).version == 2
    assert set(tmp_path.rglob("*.parquet")) == files

    after = corpus.read()
    assert_rows_equal(after.select("doc_id", "text"), rows)
    assert_contiguous_positions(after)
    assert all(
        390 < count < 410 for _, count in after.groupBy("shard").count().collect()
    )
    assert_rows_equal(corpus.read(shard=4), after.filter("shard = 4").collect())
    assert_rows_equal(corpus.read(version=1), before)


def test_skewed_key_is_split_across_write_tasks(spark, tmp_path, as_if_large):
    docs = spark.range(0, 6000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    sharded_df = ShardedCorpus(spark, tmp_path).write(docs, 2)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 1200
    )
    assert_contiguous_positions(sharded_df)
    ordered_rows = (
        sharded_df.orderBy("shard", "position")
        .select("shard", "virtual_slot", "doc_id")
        .collect()
    )
    assert (len(ordered_rows), ordered_rows) == (6000, sorted(ordered_rows))


def test_failed_write_leaves_previous_version_readable(spark, frame, tmp_path):
    corpus = ShardedCorpus(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        corpus.read()
    corpus.write(frame(DOCS_SCHEMA, (1, "kept")), 2)
    with pytest.raises(PySparkException):
        corpus.write(
            spark.range(9).selectExpr(
                "id AS doc_id", "'lost' AS text", "1 DIV (id - 8) AS failing"
            ),
            2,
        )
    assert_rows_equal(
        corpus.read().select("doc_id", "text", "position"), [(1, "kept", 0)]
    )


def test_sharding_by_text_colocates_duplicates(spark, frame, tmp_path):
    docs = frame(DOCS_SCHEMA, *((n, f"text {n % 20}") for n in range(200)))
    slot_map = ShardedCorpus(spark, tmp_path, keys=["text"]).plan(docs, 4)
    assert docs.select("text", slot_map.shard()).distinct().count() == 20


def test_shards_edge_case_documents(spark, cluttered, tmp_path):
    rows = make_edge_case_documents()
    sharded_df = ShardedCorpus(spark, tmp_path).write(cluttered(rows), 40)
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "size"), [(*row, "x") for row in rows]
    )
    assert_contiguous_positions(sharded_df)
