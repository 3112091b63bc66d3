"""Benchmark contamination detection in training documents using winnowing (Schleimer et al., 2003).

The k-gram with the minimum hash in each sliding window of words is selected as a fingerprint. Selection
depends only on the window, so a window shared by a document and a benchmark item yields the same fingerprint
at the same offset in both. Fingerprints are joined, and each candidate match is expanded to the windows
that contain it, which are then compared word for word with the item's windows. The result is therefore
exact. Items are aggregated before both joins, so common phrases cannot cause a many-to-many join explosion.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_sort,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from starwharf.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    struct_array,
    window_hashes,
)
from starwharf.llm.documents import row_key, temp_column_name, sanitize_text
from starwharf.llm.tasks import make_text_udf
from starwharf.llm.words import Words
from starwharf.operators.joins import lookup_join
from starwharf.sources.scratch import materialize

WINDOW = 10

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Number of 64-bit cells in the Bloom filter (8 MB), regardless of benchmark size.
_BLOOM_FILTER_CELLS = 1 << 20
# `around` holds the words of all windows that contain a fingerprint, and `first` is the index of its first word.
_FINGERPRINTS_SCHEMA = "n_words long, prints array<struct<window: long, fingerprint: long, first: long, around: array<string>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return (doc_id, n_words, spans, item_ids) for each row, matched against a benchmark of (item_id, text).

    A document matches wherever it contains `window` consecutive words of an item, or all words of a shorter
    item. `spans` are the maximal runs of matched words, as word index ranges [`start`, `end`), and `item_ids`
    are the distinct matching items; both are sorted. Texts with no words never match. An item with a null id
    can match but is not listed. Each row is evaluated on its own text regardless of its id, and duplicate
    rows are each reported. Other columns are ignored, and either table may be empty.
    """
    winnowed_df, matches_df = _find_matching_windows(docs, benchmark, window)
    doc_matches_df = matches_df.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans"),
        array_distinct(flatten(collect_set("item_ids"))).alias("item_ids"),
    )
    return lookup_join(winnowed_df.drop("prints"), doc_matches_df, ["key"]).select(
        "key.doc_id",
        "n_words",
        _merge_spans(coalesce("spans", array())).alias("spans"),
        array_sort(coalesce("item_ids", array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    _, matches_df = _find_matching_windows(docs, benchmark, window)
    key_col = temp_column_name()
    contaminated_df = materialize(
        matches_df.select(col("key").alias(key_col)).distinct()
    )
    return docs.join(contaminated_df, row_key() == col(key_col), "left_anti")


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the winnowed documents (key, n_words, prints) and their matching windows (key, start, end, item_ids)."""
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    winnow_items_udf = make_text_udf(
        spark, partial(_winnow_items, window), _FINGERPRINTS_SCHEMA
    )
    items_df = benchmark.select(
        "item_id", inline(winnow_items_udf(sanitize_text())["prints"])
    )
    items_df = _expand_to_windows(items_df).groupBy("window", "fingerprint", "passage")
    items_df = materialize(
        items_df.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    windows = items_df.agg(collect_set("window")).first()[0] or [window]
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(items_df))

    winnow_docs_udf = make_text_udf(
        spark, partial(_winnow_documents, windows, bloom_filter), _FINGERPRINTS_SCHEMA
    )
    winnowed_df = docs.select(
        row_key().alias("key"), winnow_docs_udf(sanitize_text()).alias("found")
    )
    winnowed_df = materialize(winnowed_df.select("key", "found.*"))
    fingerprints_df = winnowed_df.select("key", inline("prints"))
    candidates_df = lookup_join(
        fingerprints_df,
        items_df.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    matches_df = _expand_to_windows(candidates_df).join(
        items_df, ["window", "fingerprint", "passage"]
    )
    return winnowed_df, matches_df.selectExpr(
        "key", "start", "start + window AS end", "item_ids"
    )


def _expand_to_windows(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per containing window, with its `start` and its words as `passage`."""
    windows_expr = """transform(sequence(0, int(size(around) - window)), shift -> (
        first + shift AS start, array_join(slice(around, shift + 1, int(window)), ' ') AS passage))"""
    return fingerprints_df.select("*", inline(expr(windows_expr))).drop(
        "first", "around"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by finding the boundaries of each run of matched word positions."""
    positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    next_positions = transform(positions, lambda pos: pos + 1)
    starts = array_sort(array_except(positions, next_positions))
    ends = array_sort(array_except(next_positions, positions))
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def _build_bloom_filter(items_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark fingerprints, setting two bits in one cell for each.

    It prunes nearly all fingerprints of clean text before the join. A very large benchmark only raises the
    false positive rate.
    """
    bits = expr(
        "bit_or(shiftleft(1L, int(fingerprint >>> 58)) | shiftleft(1L, int(fingerprint >>> 52 & 63)))"
    )
    cell = col("fingerprint").bitwiseAND(_BLOOM_FILTER_CELLS - 1)
    nonzero_cells = (
        items_df.groupBy(cell.alias("cell")).agg(bits.alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _might_contain(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cells = sieve[fingerprints & (_BLOOM_FILTER_CELLS - 1)]
    return (cells >> (fingerprints >> 58)) & (
        cells >> (fingerprints >> 52 & 63)
    ) & 1 == 1


def _kgram_slack(window):
    """Return the window size minus the k-gram size. For example, 10-word windows use 7-grams."""
    return window * 3 // 10


def winnow(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each window's minimum-hash k-gram, taking the rightmost on ties."""
    k = window - _kgram_slack(window)
    kgram_hashes = window_hashes(words.hashes, k)
    n_windows = max(len(kgram_hashes) - (window - k), 0)
    min_hashes = kgram_hashes[:n_windows]
    shifts = np.zeros(n_windows, np.int32)
    for shift in range(1, window - k + 1):
        candidates = kgram_hashes[shift : shift + n_windows]
        shifts = np.maximum(shifts, (candidates <= min_hashes) * np.int32(shift))
        min_hashes = np.minimum(min_hashes, candidates)
    starts = words.window_starts(window)
    positions, _ = run_lengths(starts + shifts[starts])
    return positions, kgram_hashes[positions]


def _winnow_items(window: int, texts: pa.Array) -> pa.StructArray:
    """Fingerprint each benchmark item. Items shorter than `window` use their own length as the window size."""
    words = Words(texts, _SEPARATORS, lower_ascii=True)
    item_window_sizes = np.clip(words.counts, 1, window)
    fingerprints_by_window = {}
    for window_size in set(item_window_sizes.tolist()):
        positions, fingerprints = winnow(words, window_size)
        mask = item_window_sizes[words.text_of[positions]] == window_size
        fingerprints_by_window[window_size] = positions[mask], fingerprints[mask]
    return _with_context(words, fingerprints_by_window)


def _winnow_documents(
    windows: list[int], sieve: Broadcast, texts: pa.Array
) -> pa.StructArray:
    """Return each document's fingerprints that pass the Bloom filter `sieve`, for every benchmark window size."""
    words = Words(texts, _SEPARATORS, lower_ascii=True)
    fingerprints_by_window = {}
    for window_size in windows:
        positions, fingerprints = winnow(words, window_size)
        mask = _might_contain(sieve.value, fingerprints)
        fingerprints_by_window[window_size] = positions[mask], fingerprints[mask]
    return _with_context(words, fingerprints_by_window)


def _with_context(
    words: Words, fingerprints_by_window: dict[int, tuple[np.ndarray, np.ndarray]]
) -> pa.StructArray:
    """Attach the words of all containing windows to each fingerprint, so matches can be expanded without the text."""
    positions, fingerprints = map(np.concatenate, zip(*fingerprints_by_window.values()))
    window_sizes = np.repeat(
        list(fingerprints_by_window),
        [len(starts) for starts, _ in fingerprints_by_window.values()],
    )
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    fingerprints = fingerprints[order]
    window_sizes = window_sizes[order]
    text_indices = np.searchsorted(words.first, positions, "right") - 1
    word_offsets = positions - words.first[text_indices]
    lookback = np.minimum(_kgram_slack(window_sizes), word_offsets)
    lookahead = np.minimum(window_sizes, words.counts[text_indices] - word_offsets)
    entries = struct_array(
        window=window_sizes,
        fingerprint=fingerprints.view(np.int64),
        first=word_offsets - lookback,
        around=list_array(
            words.spell(concat_ranges(positions - lookback, lookback + lookahead)),
            lengths_to_offsets(lookback + lookahead),
        ),
    )
    return struct_array(
        n_words=words.counts,
        prints=list_array(entries, np.searchsorted(positions, words.first)),
    )
