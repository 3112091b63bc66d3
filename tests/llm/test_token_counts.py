from random import Random

from pyspark.sql.functions import expr

from starwharf.llm.token_counts import EDITS_TYPE, apply_edits, build_count_trees
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    make_prose,
    make_edge_case_text,
)
from tests.support import assert_rows_equal


def assert_valid_token_tree(row, library_ids) -> None:
    """Assert that each leaf holds its text span's token count and each internal node the sum of its children."""
    n_leaves, start = len(row.char_tree) // 2, 0
    for tree in (row.char_tree, row.token_tree):
        assert all(
            tree[node] == tree[2 * node] + tree[2 * node + 1]
            for node in range(1, n_leaves)
        )
    for n_chars, n_tokens in zip(row.char_tree[n_leaves:], row.token_tree[n_leaves:]):
        assert len(library_ids(row.text[start : start + n_chars])) == n_tokens
        start += n_chars
    assert (row.char_tree[1], row.token_tree[1]) == (len(row.text), row.n_tokens)
    assert row.n_tokens == len(library_ids(row.text))


def with_edits(trees, edits_sql: str):
    return trees.withColumn("edits", expr(edits_sql).cast(EDITS_TYPE))


def test_counts_stay_exact_after_multiple_rounds_of_random_edits(frame, library_ids):
    rng = Random(0)
    texts = {
        n: (
            make_edge_case_text(rng, rng.randint(0, 150))
            if n % 2
            else make_prose(rng, n)
        )
        for n in range(120)
    }
    trees = build_count_trees(frame(DOCS_SCHEMA, *texts.items()), leaf_bytes=8)
    for _ in range(3):
        edit_rows = []
        for doc_id, text in texts.items():
            offsets = sorted(
                rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 4))
            )
            spans = [
                (a, rng.choice([a, min(a + 1, b), b]))
                for a, b in zip(offsets[::2], offsets[1::2])
            ]
            edits = [
                (start, end, make_edge_case_text(rng, rng.choice([0, 1, 3, 80])))
                for start, end in spans
            ]
            for start, end, replacement in reversed(edits):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
            edit_rows.append((doc_id, edits))
        result = apply_edits(
            trees.join(frame(f"doc_id long, edits {EDITS_TYPE}", *edit_rows), "doc_id"),
            leaf_bytes=8,
        )
        rows = result.collect()
        assert {row.doc_id: row.text for row in rows} == texts
        for row in rows:
            assert_valid_token_tree(row, library_ids)
        trees = frame(result.schema, *rows)


def test_small_edit_to_long_text_reencodes_few_characters(frame, library_ids):
    trees = build_count_trees(frame(DOCS_SCHEMA, (1, make_prose(Random(0), 10_000))))
    row = apply_edits(with_edits(trees, "array((30000, 30005, 'x y'))")).first()
    assert row.n_tokens == len(library_ids(row.text))
    assert 0 < row.n_reencoded_chars < 600


def test_handles_null_overlapping_and_out_of_range_edits(frame, library_ids):
    edits_sql = "array((8, 99, 'Z'), NULL, (NULL, 3, 'no'), (-4, 2, 'A'), (1, 4, NULL), (6, NULL, 'B'), (6, 2, 'C'))"
    row = apply_edits(
        with_edits(build_count_trees(frame(DOCS_SCHEMA, (1, "0123456789"))), edits_sql)
    ).first()
    assert row.text == "A45BC67Z"
    assert_valid_token_tree(row, library_ids)


def test_edge_case_documents_without_edits(cluttered, library_ids):
    rows = make_edge_case_documents()
    result = apply_edits(with_edits(build_count_trees(cluttered(rows)), "NULL"))
    expected = [
        (doc_id, text or "", len(library_ids(text)), len(library_ids(text)), 0)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result.select(
            "doc_id", "text", "n_tokens", "n_tokens_before", "n_reencoded_chars"
        ),
        expected,
    )


def test_empty_table_returns_no_rows(frame):
    assert (
        apply_edits(with_edits(build_count_trees(frame(DOCS_SCHEMA)), "NULL")).collect()
        == []
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_ids):
    # Synthetic text that deliberately contains invalid UTF-8.
    row = build_count_trees(
        spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    ).first()
    assert (row.text, row.n_tokens) == ("a�b", len(library_ids("a�b")))
