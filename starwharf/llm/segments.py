"""Cached tokenization by segment. Segments are recurring, word-like spans whose boundaries no token crosses."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from starwharf.llm.arrays import list_array, pack, unpack

_ENTRY_OVERHEAD = 140


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the tokenizer file at `path`, which defaults to `default_name` under TOKENIZER_DIR."""
    return spark.sparkContext.broadcast(
        Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
    )


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Return a view of every pair of adjacent bytes as a little-endian 16-bit integer."""
    return np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))


@dataclass(frozen=True)
class TokenizedBatch:
    """Tokenized texts in one byte buffer. Segment i starts at byte `cuts[i]` and its ids at `ids[id_cuts[i]]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    cuts: np.ndarray
    ids: np.ndarray
    id_cuts: np.ndarray

    def ids_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        return self.id_cuts[np.searchsorted(self.cuts, byte_offsets)]

    def by_text(self) -> pa.ListArray:
        return list_array(self.ids, self.ids_before(self.text_offsets))


class SegmentTokenizer:
    """Encodes each distinct segment once and caches the results, up to about `cache_bytes`.

    `find_boundaries` returns the offsets at which a byte buffer can be split, and `encode` returns each
    segment's token ids as packed 32-bit integers.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], list[bytes]],
        cache_bytes: int = 96 << 20,
    ):
        self._find_cuts = find_boundaries
        self._encode = encode
        self.cache_bytes = cache_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> TokenizedBatch:
        data, text_offsets = unpack(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[self._find_cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pack(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.array(encoded, pa.large_binary()).take(segments.indices)
        return TokenizedBatch(data, text_offsets, boundaries, *unpack(ids, np.int32))

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, segments))
        if cache_misses := [i for i, ids in enumerate(encoded) if ids is None]:
            for i, ids in zip(
                cache_misses, self._encode([segments[i].decode() for i in cache_misses])
            ):
                encoded[i] = self._known[segments[i]] = ids
                self._known_bytes += len(segments[i]) + len(ids) + _ENTRY_OVERHEAD
        if self._known_bytes > self.cache_bytes:
            self._forget_newest()
        return encoded

    def _forget_newest(self) -> None:
        """Evict the newest cache entries. Frequent segments appear early, so the newest are least likely to be reused."""
        while self._known_bytes > self.cache_bytes * 3 // 4:
            segment, ids = self._known.popitem()
            self._known_bytes -= len(segment) + len(ids) + _ENTRY_OVERHEAD
