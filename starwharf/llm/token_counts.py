"""Incrementally maintain exact token counts under edits, without re-tokenizing whole documents.

Each document has a segment tree. A leaf is a span of whole pre-tokens, and every node stores the code point
and token counts of its subtree. Whether a position is a valid leaf boundary depends only on the characters on
either side, so an edit only affects the leaves that contain it or one of its two adjacent characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, transform

from starwharf.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    struct_array,
)
from starwharf.llm.byte_bpe import DEFAULT_TOKENIZER, load_tokenizer
from starwharf.llm.documents import sanitize_text
from starwharf.llm.segments import TokenizedBatch, broadcast_vocabulary
from starwharf.llm.tasks import SLICE_BYTES, batch_ranges, ship_library, make_text_udf

LEAF_BYTES = 256
EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"

_TREE_SCHEMA = "n_tokens long, char_tree array<int>, token_tree array<int>"
_EDIT_RESULT_SCHEMA = (
    f"text string, {_TREE_SCHEMA}, n_tokens_before long, n_reencoded_chars long"
)
# Edits can grow a leaf to this multiple of its target size before the tree is rebuilt with more leaves.
_LEAF_GROWTH = 4


def build_count_trees(
    docs: DataFrame, tokenizer_path: str | None = None, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return (doc_id, text, n_tokens, char_tree, token_tree) for every row. Null text becomes an empty string.

    The trees are arrays with the root at index 1 and the children of node i at 2i and 2i + 1. Ids are passed
    through, so nulls and duplicates are allowed. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    definition = broadcast_vocabulary(spark, tokenizer_path, DEFAULT_TOKENIZER)
    build_trees_udf = make_text_udf(
        spark, partial(_build_trees_batch, definition, leaf_bytes), _TREE_SCHEMA
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    return texts_df.withColumn("tree", build_trees_udf("text")).select(
        "doc_id", "text", "tree.*"
    )


def apply_edits(
    trees_df: DataFrame, tokenizer_path: str | None = None, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Apply each row's `edits`, and return the updated trees with `n_tokens_before` and `n_reencoded_chars`.

    An edit replaces the code points in [start, end) of the stored text. Edits are applied in `start` order,
    with ties in list order. Offsets are clamped to the text bounds and to the end of the previous edit.
    A null `end` inserts and a null `replacement` deletes; a null `start`, edit or list is a no-op.
    """
    spark = trees_df.sparkSession
    ship_library(spark)
    definition = broadcast_vocabulary(spark, tokenizer_path, DEFAULT_TOKENIZER)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batch_ranges(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                yield _apply_edits_batch(definition, leaf_bytes, batch[start:end])

    normalized_edits = transform(
        "edits", lambda edit: struct(edit["start"], edit["end"], edit["replacement"])
    )
    input_df = trees_df.select(
        "doc_id",
        "text",
        "char_tree",
        "token_tree",
        normalized_edits.cast(EDITS_TYPE).alias("edits"),
    )
    return input_df.mapInArrow(
        edit_partition,
        f"doc_id {input_df.schema['doc_id'].dataType.simpleString()}, {_EDIT_RESULT_SCHEMA}",
    )


@dataclass
class _EditRegion:
    """A range of leaves [first, last], the text span [start, end) they cover, and the edits within it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)


@dataclass
class _CountTree:
    chars: list[int]
    tokens: list[int]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing `position`, clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def regions(self, edits: list[tuple[int, int, str]]) -> list[_EditRegion]:
        regions = []
        for start, end, replacement in edits:
            (first, first_start), (last, last_start) = self.locate(
                start - 1
            ), self.locate(end)
            if not regions or regions[-1].last < first:
                regions.append(_EditRegion(first, last, first_start, first_start))
            region = regions[-1]
            region.last, region.end = last, last_start + self.chars[last]
            region.edits.append((start, end, replacement))
        return regions

    def replace(self, changes: list[tuple[_EditRegion, list[int], list[int]]]) -> None:
        """Replace each region's leaves with the given code point and token counts."""
        if all(
            len(chars) <= _LEAF_GROWTH * (region.last - region.first + 1)
            for region, chars, _ in changes
        ):
            for region, chars, tokens in changes:
                _update_sums(self.chars, region, chars)
                _update_sums(self.tokens, region, tokens)
        else:
            self._regrow(changes)

    def _regrow(self, changes: list[tuple[_EditRegion, list[int], list[int]]]) -> None:
        """Rebuild the tree from the unchanged and new leaves, without re-tokenizing."""
        n_leaves = len(self.chars) // 2
        leaves = list(zip(self.chars[n_leaves:], self.tokens[n_leaves:]))
        for region, chars, tokens in reversed(changes):
            leaves[region.first - n_leaves : region.last - n_leaves + 1] = zip(
                chars, tokens
            )
        nonempty_leaves = np.array([leaf for leaf in leaves if leaf[0]])
        self.chars, self.tokens = (
            _build_sum_trees(values, np.array([len(nonempty_leaves)]))[0].as_py()
            for values in nonempty_leaves.T
        )


def _update_sums(sums: list[int], region: _EditRegion, leaf_values: list[int]) -> None:
    """Distribute new values across the region's existing leaves and recompute only their ancestors."""
    low, high = region.first, region.last
    sums[low : high + 1] = [0] * (high - low + 1)
    for i, value in enumerate(leaf_values):
        sums[low + i * (high - low + 1) // len(leaf_values)] += value
    while low > 1:
        low, high = low // 2, high // 2
        for node in range(low, high + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _compute_leaf_counts(
    tokenized: TokenizedBatch, leaf_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of code points per leaf, tokens per leaf and leaves per text."""
    starts = tokenized.text_offsets
    target_offsets = concat_ranges(
        starts[:-1], -(-np.diff(starts) // leaf_bytes), step=leaf_bytes
    )
    boundaries = sorted_distinct(
        np.concatenate(
            [tokenized.cuts[np.searchsorted(tokenized.cuts, target_offsets)], starts]
        )
    )
    continuation_offsets = np.flatnonzero(tokenized.data & 0xC0 == 0x80)
    char_offsets = boundaries - np.searchsorted(continuation_offsets, boundaries)
    return (
        np.diff(char_offsets),
        np.diff(tokenized.ids_before(boundaries)),
        np.diff(np.searchsorted(boundaries, starts)),
    )


def _build_sum_trees(
    leaf_values: np.ndarray, leaves_per_text: np.ndarray
) -> pa.ListArray:
    """Build one segment tree per text, bottom-up. Each tree's leaves are zero-padded to a power of two."""
    depths = np.ceil(np.log2(np.maximum(leaves_per_text, 1))).astype(np.int64)
    offsets = lengths_to_offsets(2 << depths)
    sums = np.zeros(offsets[-1], np.int32)
    sums[concat_ranges(offsets[:-1] + (1 << depths), leaves_per_text)] = leaf_values
    for depth in reversed(range(depths.max())):
        tree_offsets = offsets[:-1][depths > depth, None]
        nodes = np.arange(1 << depth, 2 << depth)
        sums[tree_offsets + nodes] = (
            sums[tree_offsets + 2 * nodes] + sums[tree_offsets + 2 * nodes + 1]
        )
    return list_array(sums, offsets)


def _build_trees_batch(
    definition: Broadcast, leaf_bytes: int, texts: pa.Array
) -> pa.StructArray:
    tokenized = load_tokenizer(definition.value)(texts)
    chars, tokens, leaves_per_text = _compute_leaf_counts(tokenized, leaf_bytes)
    totals = np.diff(tokenized.ids_before(tokenized.text_offsets))
    return struct_array(
        n_tokens=totals,
        char_tree=_build_sum_trees(chars, leaves_per_text),
        token_tree=_build_sum_trees(tokens, leaves_per_text),
    )


def _sort_edits(
    edits: list[dict | None] | None, text_length: int
) -> list[tuple[int, int, str]]:
    valid_edits = [edit for edit in edits or [] if edit and edit["start"] is not None]
    sorted_edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"] or 0, start), text_length)
        sorted_edits.append((start, end, edit["replacement"] or ""))
    return sorted_edits


def _splice_text(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _apply_edits_batch(
    definition: Broadcast, leaf_bytes: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    trees = list(
        map(_CountTree, batch["char_tree"].to_pylist(), batch["token_tree"].to_pylist())
    )
    edits = [
        _sort_edits(raw_edits, len(text))
        for raw_edits, text in zip(batch["edits"].to_pylist(), texts)
    ]
    regions = [tree.regions(doc_edits) for tree, doc_edits in zip(trees, edits)]
    n_tokens_before = [tree.tokens[1] for tree in trees]

    edited_spans = [
        _splice_text(text, region.start, region.end, region.edits)
        for text, doc_regions in zip(texts, regions)
        for region in doc_regions
    ]
    *leaf_values, leaves_per_span = _compute_leaf_counts(
        load_tokenizer(definition.value)(pa.array(edited_spans, pa.large_string())),
        leaf_bytes,
    )
    new_leaves = zip(
        *(
            list_array(values, lengths_to_offsets(leaves_per_span)).to_pylist()
            for values in leaf_values
        )
    )
    n_reencoded_chars = []
    for tree, doc_regions in zip(trees, regions):
        changes = [(region, *next(new_leaves)) for region in doc_regions]
        tree.replace(changes)
        n_reencoded_chars.append(sum(sum(chars) for _, chars, _ in changes))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(
                [
                    _splice_text(text, 0, len(text), doc_edits)
                    for text, doc_edits in zip(texts, edits)
                ],
                pa.string(),
            ),
            "n_tokens": [tree.tokens[1] for tree in trees],
            "char_tree": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            "token_tree": pa.array(
                [tree.tokens for tree in trees], pa.list_(pa.int32())
            ),
            "n_tokens_before": n_tokens_before,
            "n_reencoded_chars": n_reencoded_chars,
        }
    )
