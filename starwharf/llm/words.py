"""Vectorized word tokenization for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from starwharf.llm.arrays import (
    lengths_to_offsets,
    group_indices,
    pack,
    concat_ranges,
    span_hashes,
)

WHITE_SPACE = b" \t\n\v\f\r"


class Words:
    """A tokenized batch of texts, where text i has the word indices from `first[i]` up to `first[i + 1]`.

    A word is a maximal run of characters other than the ASCII `separators`, which must include the line feed.
    `data` holds the texts with a line feed before and after each; `starts` and `ends` are byte offsets into it.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        lower_ascii: bool = False,
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"\n".join([b"", *encoded, b""])
        self.data = data.lower() if lower_ascii else data
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in encoded])
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return group_indices(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every window of `width` words that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def per_text(self, word_indices: np.ndarray) -> np.ndarray:
        """Count how many of the given word indices belong to each text."""
        return np.bincount(self.text_of[word_indices], minlength=len(self.counts))

    def spell(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        lengths = self.ends[word_indices] - self.starts[word_indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[word_indices], lengths)
        ]
        return pack(word_bytes, lengths_to_offsets(lengths)).cast(pa.string())
