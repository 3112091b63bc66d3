from random import Random

import pyarrow as pa

from starwharf.llm.decontamination import drop_contaminated, find_contamination, winnow
from starwharf.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    ITEMS_SCHEMA,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_rows_equal, sort_rows


def expand_spans(report) -> list[tuple]:
    return sort_rows(
        (
            doc_id,
            n_words,
            [position for span in spans for position in range(*span)],
            item_ids,
        )
        for doc_id, n_words, spans, item_ids in report.collect()
    )


def test_winnowing_selects_sparse_positions_covering_every_window():
    positions, _ = winnow(Words(pa.array([make_prose(Random(0), 5000)])), 10)
    assert len(positions) < 0.45 * 5000
    assert all(
        set(positions) & set(range(start, start + 4)) for start in range(0, 4991, 7)
    )


def test_flags_ten_word_overlap_but_not_nine(frame):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = frame(
        DOCS_SCHEMA,
        (1, "So: TWO, three-four five\nsix (seven) eight nine ten eleven. End"),
        (2, "one two three four five six seven eight nine and ten eleven twelve"),
        (3, f"{item} tiny item, a gap, tiny item"),
    )
    result = find_contamination(docs, frame(ITEMS_SCHEMA, (7, item), (8, "Tiny item!")))
    assert_rows_equal(
        result,
        [
            (1, 12, [(1, 11)], [7]),
            (2, 13, [], []),
            (3, 18, [(0, 14), (16, 18)], [7, 8]),
        ],
    )


def test_matches_brute_force_with_frequent_fingerprint_ties(frame, as_if_large):
    rng = Random(3)
    rows = [
        (n, " ".join(rng.choices("aaab", k=rng.randint(0, 60)))) for n in range(150)
    ]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randint(7, 25)))) for n in range(25)
    ] + [(99, "a " * 14)]
    result = find_contamination(frame(DOCS_SCHEMA, *rows), frame(ITEMS_SCHEMA, *items))
    assert expand_spans(result) == sort_rows(brute_force.contamination(rows, items))


def test_frequent_prefix_is_flagged_only_when_tenth_word_matches(frame, as_if_large):
    prefix = "which of the following is the best answer to"
    items = [
        (n, f"{prefix} {f'q{n}' if n % 3 else 'this'} a{n} b{n}") for n in range(6000)
    ]
    rows = [(n, f"{prefix} d{n} e{n}") for n in range(6000)] + [
        (-1, f"{prefix} q7"),
        (-2, f"so {prefix} this"),
    ]
    result = find_contamination(
        frame(DOCS_SCHEMA, *rows), frame(ITEMS_SCHEMA, *items)
    ).filter("size(spans) > 0")
    assert_rows_equal(
        result, [(-1, 10, [(0, 10)], [7]), (-2, 11, [(1, 11)], list(range(0, 6000, 3)))]
    )


def test_handles_edge_case_rows(frame, cluttered):
    rows = make_edge_case_documents()
    passage = " ".join(rows[5][1].split()[20:45])
    items = [
        (1, passage),
        (1, passage),
        (2, passage),
        (3, None),
        (4, "?!"),
        (None, "Word"),
        (5, "ab ab ab"),
    ]
    docs = cluttered(rows)
    benchmark = cluttered(items, ITEMS_SCHEMA)
    expected = brute_force.contamination(rows, items)
    assert expand_spans(find_contamination(docs, benchmark)) == sort_rows(expected)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs.select("doc_id", "text"),
        [row for row, (_, _, matches, _) in zip(rows, expected) if not matches],
    )


def test_empty_benchmark_yields_no_matches(frame):
    assert_rows_equal(
        find_contamination(frame(DOCS_SCHEMA, (1, "some words")), frame(ITEMS_SCHEMA)),
        [(1, 2, [], [])],
    )
