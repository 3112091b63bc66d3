from random import Random

import numpy as np
import pytest

from starwharf.llm.jaccard_join import JaccardJoin
from starwharf.llm.shingles import shingle_sets
from starwharf.llm.signatures import min_overlap, signatures
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows_equal, get_final_plan


def make_near_duplicate_corpus() -> list[tuple]:
    """Generate near-duplicates above and below the threshold, an edit chain, exact duplicates and boilerplate-only texts."""
    rng = Random(1)
    base_text, texts = make_prose(rng, 150), []
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)]
    chained_text = make_prose(rng, 200)
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 3) for _ in range(25)
    ]
    texts += [make_prose(rng, 50)] * 40
    boilerplate_lines = [make_prose(rng, 25) for _ in range(5)]
    texts += [
        "\n".join(rng.sample(boilerplate_lines, rng.randint(1, 5))) for _ in range(80)
    ]
    texts += [
        make_prose(rng, rng.randint(1, 80)) + f"\n{boilerplate_lines[0]}"
        for _ in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_sets_at_threshold_share_a_signature_even_if_prefixes_differ(percent):
    rng = np.random.default_rng(percent)
    for _ in range(400):
        union_size = int(rng.integers(1, 600))
        tokens = np.sort(rng.integers(0, 2**64, union_size, dtype=np.uint64))
        levels = rng.choice(rng.integers(1, 16, 3), union_size)
        order = np.argsort(levels, kind="stable")
        tokens, levels, n_unshared = (
            tokens[order],
            levels[order],
            union_size - min_overlap(union_size, percent),
        )
        side = np.concatenate(
            [rng.random(n_unshared) < rng.random(), np.full(union_size - n_unshared, 2)]
        )
        side = rng.permutation(side) if rng.random() < 0.5 else side
        left, right = (
            signatures(
                tokens[side != n], levels[side != n], int((side != n).sum()), percent
            )
            for n in (0, 1)
        )
        assert np.intersect1d(left, right).size


def test_frequent_tokens_are_indexed_only_as_linearly_many_combinations():
    tokens = np.sort(
        np.random.default_rng(0).integers(0, 2**64, 20_000, dtype=np.uint64)
    )
    assert np.array_equal(
        signatures(tokens, np.full(20_000, 1), 20_000, 80), tokens[:4001]
    )
    for level in (8, 20):
        combined_signatures = signatures(tokens, np.full(20_000, level), 20_000, 80)
        assert not np.intersect1d(combined_signatures, tokens).size
        assert len(combined_signatures) < 4 * len(tokens)


def test_components_and_pairs_match_brute_force(frame, as_if_large):
    rows = make_near_duplicate_corpus()
    join = JaccardJoin(frame(DOCS_SCHEMA, *rows), tile_shingles=8000)
    assert_rows_equal(join.components(), brute_force.components(rows))

    doc_shingles = [brute_force.shingles(text) for _, text in rows]
    assert_rows_equal(
        join.membership(),
        [
            (doc_id, len(shingles), doc_shingles.index(shingles))
            for doc_id, shingles in enumerate(doc_shingles)
        ],
    )
    similarities = brute_force.links([text for _, text in rows])
    representative_ids = {doc_shingles.index(shingles) for shingles in doc_shingles}
    assert_rows_equal(
        join.pairs(),
        [
            (i, j, similarity)
            for (i, j), similarity in similarities.items()
            if {i, j} <= representative_ids
        ],
    )


def test_handles_blocks_and_tiles_split_across_arrow_batches(frame, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "2000"})
    rows = make_near_duplicate_corpus()
    assert_rows_equal(
        JaccardJoin(frame(DOCS_SCHEMA, *rows)).components(),
        brute_force.components(rows),
    )


def test_large_cluster_indexed_by_shingle_triples_matches_brute_force(frame):
    rng = Random(2)
    base_text = make_prose(rng, 70)
    variants = [
        apply_random_edits(rng, base_text, rng.randint(1, 2)) for _ in range(700)
    ]
    rows = list(
        enumerate(
            variants + [apply_random_edits(rng, variant, 1) for variant in variants]
        )
    )
    assert_rows_equal(
        JaccardJoin(frame(DOCS_SCHEMA, *rows)).components(),
        brute_force.components(rows),
    )


def test_empty_tiles_from_oversized_sets_do_not_drop_matches(frame):
    rng = Random(3)
    chained_text = make_prose(rng, 400)
    rows = [
        (doc_id, chained_text := apply_random_edits(rng, chained_text, 5))
        for doc_id in range(8)
    ]
    assert_rows_equal(
        JaccardJoin(frame(DOCS_SCHEMA, *rows), tile_shingles=300).components(),
        brute_force.components(rows),
    )


def test_indexing_shuffles_text_once(spark, sample_dir):
    plan = get_final_plan(
        shingle_sets(spark.read.parquet(f"{sample_dir}/documents.parquet"), 5, 80)
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)


def test_similarity_threshold_is_inclusive(frame):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, "É"),
        (6, "é"),
    ]
    result = JaccardJoin(frame(DOCS_SCHEMA, *rows), width=1).components()
    assert_rows_equal(
        result, [(1, 4, 1), (2, 5, 1), (3, 3, 3), (4, 4, 4), (5, 1, 5), (6, 1, 6)]
    )


def test_deduplicates_edge_case_rows_with_a_single_shuffle(cluttered, as_if_large):
    rows = make_edge_case_documents()
    docs = cluttered(rows)
    join = JaccardJoin(docs)
    assert_rows_equal(join.components(), brute_force.components(rows))
    deduplicated = join.one_per_component()
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        set(rows) - {(1005, "WORD"), (None, rows[5][1])},
    )
    docs_plan, _ = get_final_plan(deduplicated).split("LocalTableScan")
    assert docs_plan.count("Exchange") == 1
