"""Tests for the built-in jobs and the corpus pipeline, using sample tables and generated datasets."""

import hashlib
import html
import re
import zlib
from collections.abc import Callable
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starwharf.llm import jobs
from starwharf.llm.__main__ import JOBS, main
from starwharf.llm.sentence_pieces import decode_pieces
from starwharf.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    ITEMS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    apply_random_edits,
    make_labelled_corpus,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def folder(cluttered, tmp_path) -> Callable[..., str]:
    def write_tables(**tables: list[tuple]) -> str:
        schemas = {
            "documents": DOCS_SCHEMA,
            "labels": LABELS_SCHEMA,
            "benchmark": ITEMS_SCHEMA,
            "pages": PAGES_SCHEMA,
        }
        for name, schema in schemas.items():
            cluttered(tables.get(name, []), schema).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write_tables


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_near_duplicate_components(spark, sample_dir):
    expected = brute_force.components(read(sample_dir, "documents", "doc_id", "text"))
    assert_rows_equal(jobs.near_duplicate_components(spark, sample_dir), expected)


def test_benchmark_contamination(spark, sample_dir):
    rows = read(sample_dir, "documents", "doc_id", "text")
    items = read(sample_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, matches, item_ids in brute_force.contamination(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, len(matches), len(item_ids), digest, bool(matches))
        )
    assert_rows_equal(jobs.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.near_duplicate_components,
            jobs.NEAR_DUPLICATE_COMPONENTS_SQL,
            id="components",
        ),
        pytest.param(
            jobs.benchmark_contamination,
            jobs.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
    ],
)
def test_job_matches_reference_sql_on_edge_cases(spark, folder, job, statement):
    rng, rows = Random(4), make_edge_case_documents()
    chain_text = make_prose(rng, 200)
    rows += [
        (doc_id, chain_text := apply_random_edits(rng, chain_text, 3))
        for doc_id in range(6)
    ]
    items = [
        (9, chain_text),
        (10, chain_text),
        (None, "Word"),
        (3, None),
        (4, "ab ab ab"),
    ]
    data_dir = folder(documents=rows, benchmark=items)
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_token_id_files(spark, sample_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read(sample_dir, "documents", "doc_id", "text")):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(jobs.token_id_files(spark, sample_dir), expected)


def test_balanced_shards(spark, sample_dir):
    result = jobs.balanced_shards(spark, sample_dir)
    rows = read(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert_rows_equal(result.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = dict(result.groupBy("shard").sum("size").collect())
    assert set(shard_sizes) == set(range(40))
    assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())


def test_quality_jobs_agree_with_held_out_labels(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    scores, verdicts = (
        job(spark, large_sample_dir)
        for job in (jobs.quality_scores, jobs.quality_rule_verdicts)
    )
    held_out = scores.filter("held_out").join(verdicts, "doc_id").join(labels, "doc_id")
    assert (
        min(
            held_out.selectExpr(
                "avg(int(predicted = quality))", "avg(int(int(kept) = quality))"
            ).first()
        )
        > 0.93
    )


def test_page_main_texts(spark, sample_dir):
    expected = []
    for page_id, url, page_html in read(sample_dir, "pages", "page_id", "url", "html"):
        parts = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page_html, re.DOTALL)[0]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.page_main_texts(spark, sample_dir), expected)


def test_all_jobs_and_pipeline_accept_empty_tables(spark, folder):
    data_dir = folder()
    assert len(JOBS) == 9
    for job in [*JOBS.values(), corpus_pipeline.run]:
        assert job(spark, data_dir).collect() == []


def test_cli_writes_job_output_and_report(spark, folder, tmp_path):
    data_dir = folder(documents=[(1, "é"), (2, None)])
    output_args = [
        "--out-dir",
        f"{tmp_path}/shards",
        "--result",
        f"{tmp_path}/report.parquet",
    ]
    main(["balanced_shards", "--data", data_dir, *output_args])
    report = read(data_dir, "report", "doc_id", "size", "text_crc32")
    assert sorted(report) == [(1, 18, zlib.crc32("é".encode())), (2, 16, 0)]
    assert pq.read_table(tmp_path / "shards" / "version=1").num_rows == 2


def test_each_pipeline_stage_removes_only_targeted_documents(spark, folder):
    rng = Random(9)
    rows, labels = make_labelled_corpus(300)
    original = make_prose(rng, 200)
    benchmark_text = make_prose(rng, 30)
    null_id_text = make_prose(rng, 120)
    clean = [row for row, (_, quality) in zip(rows, labels) if quality] + [
        (400, original),
        (None, null_id_text),
    ]
    low_quality = [row for row, (_, quality) in zip(rows, labels) if not quality] + [
        (401, None),
        (402, ""),
    ]
    too_short = [(403, make_prose(rng, 19))]
    duplicates = [
        (404, original),
        (405, original.replace(" ", " new ", 1)),
        (400, original),
    ]
    contaminated = [
        (406, f"{make_prose(rng, 100)} {apply_random_edits(rng, benchmark_text, 1)}")
    ]
    data_dir = folder(
        documents=clean + low_quality + too_short + duplicates + contaminated,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = source = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        clean + too_short + duplicates + contaminated,
        clean + duplicates + contaminated,
        clean + contaminated,
        clean,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == source.columns
        assert_rows_equal(docs.select("doc_id", "text"), expected)
    assert_rows_equal(
        decode_pieces(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)), clean
    )
