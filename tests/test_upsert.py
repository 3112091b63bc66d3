import pytest
from hypothesis import given
from hypothesis import strategies as st

from starwharf.operators.upsert import AmbiguousMatchError, upsert, upsert_with_outcome
from tests.support import assert_rows_equal

SCHEMA = "key int, value string, first int"


def test_upsert_labels_each_row_with_its_outcome(frame):
    target_df = frame(
        SCHEMA,
        (1, "old", 10),
        (2, "old", 20),
        (3, "old", 30),
        (3, "new", 31),
        (None, "old", 40),
        (5, None, 5),
    )
    incoming_df = frame(
        SCHEMA,
        (2, None, 99),
        (3, "new", 99),
        (4, "new", 50),
        (4, "new", 51),
        (None, "new", 60),
        (5, None, 9),
    )
    assert_rows_equal(
        upsert_with_outcome(target_df, incoming_df, ["key"], insert_only=["first"]),
        [
            (1, "old", 10, "kept"),
            (2, None, 20, "changed"),
            (3, "new", 30, "changed"),
            (3, "new", 31, "unchanged"),
            (4, "new", 50, "inserted"),
            (4, "new", 51, "inserted"),
            (5, None, 5, "unchanged"),
            (None, "old", 40, "kept"),
            (None, "new", 60, "inserted"),
        ],
    )


def test_multiple_matches_for_existing_key_fail_eagerly_even_if_identical(frame):
    with pytest.raises(AmbiguousMatchError, match="several incoming rows"):
        upsert(
            frame(SCHEMA, (1, "a", 1)), frame(SCHEMA, (1, "b", 1), (1, "b", 1)), ["key"]
        )


def test_columns_are_resolved_by_name(frame):
    incoming_df = frame(
        "first int, value string, key int, extra int", (7, "b", 1, 0), (8, "c", 2, 0)
    )
    assert_rows_equal(
        upsert(frame(SCHEMA, (1, "a", 1)), incoming_df, ["key"]),
        [(1, "b", 7), (2, "c", 8)],
    )


def test_upsert_with_only_key_columns(frame):
    assert_rows_equal(
        upsert(frame("key int", (1,)), frame("key int", (1,), (2,)), ["key"]),
        [(1,), (2,)],
    )


values = st.tuples(st.sampled_from([None, "", "a"]), st.sampled_from([None, 1, 2]))


@given(
    stored=st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), values), max_size=8),
    batch=st.dictionaries(st.integers(1, 5), values),
)
def test_upsert_matches_python_reference_and_is_idempotent(frame, stored, batch):
    expected = [
        (key, batch[key][0] if key in batch else value, first)
        for key, (value, first) in stored
    ]
    expected += [(key, *row) for key, row in batch.items() if key not in dict(stored)]
    incoming_df = frame(SCHEMA, *((key, *row) for key, row in batch.items()))
    upserted_df = upsert(
        frame(SCHEMA, *((key, *row) for key, row in stored)),
        incoming_df,
        ["key"],
        ["first"],
    )
    assert_rows_equal(upserted_df, expected)
    assert_rows_equal(upsert(upserted_df, incoming_df, ["key"], ["first"]), expected)
