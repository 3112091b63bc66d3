"""Transition weights that express byte-pair encoding (BPE) as a best-path search.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe, 2023). With weight 0 for these valid pairs and minus infinity for all
others, the encoding is the only path through the lattice that has a finite score.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

from starwharf.llm.arrays import mix64, sorted_distinct

_MAX_CACHED_PAIRS = 1 << 20


class MergeWeights:
    """Transition weights between adjacent pieces. Higher-scoring merges apply first, and ties go to the leftmost."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        # Indexed by (piece, merge step): the next merge's score, and the first and last symbols before that merge.
        shape = (self._size, max(map(len, ids)))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first = np.indices(shape, np.int32)[0].copy()
        self._last = self._first.copy()
        self._is_reachable = np.ones(self._size, bool)
        piece_scores = dict(zip(ids, scores[list(ids.values())].tolist()))
        for piece in ids:
            self._record_steps(piece, ids, piece_scores)

        splits = (
            (piece[:pos], piece[pos:]) for piece in ids for pos in range(1, len(piece))
        )
        merges = {
            ids[a] * self._size + ids[b]: piece_scores[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf], np.float32)
        # Each cache entry is 2 * pair key, plus 1 if the pair is valid.
        self._verdicts = np.full(_MAX_CACHED_PAIRS, -1)

    def __call__(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        pair_keys = before * self._size + pieces
        slots = mix64(pair_keys.view(np.uint64)).view(np.int64) & (
            _MAX_CACHED_PAIRS - 1
        )
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys = sorted_distinct(pair_keys[misses])
            new_entries = 2 * new_keys + self._stay_apart(
                *np.divmod(new_keys, self._size)
            )
            self._verdicts[slots[misses]] = entries[misses] = new_entries[
                np.searchsorted(new_keys, pair_keys[misses])
            ]
        return np.where(entries & 1, 0.0, -np.inf)

    def _record_steps(
        self, piece: str, ids: dict[str, int], piece_scores: dict[str, float]
    ) -> None:
        piece_id, symbols = ids[piece], list(piece)
        for step in range(len(piece) - 1):
            scores = [piece_scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -np.inf:
                self._is_reachable[piece_id] = False
                return
            self._next_score[piece_id, step] = scores[best_idx]
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Validate each pair by replaying both pieces' merges and checking that no cross-boundary merge applies first."""
        is_valid = self._is_reachable[left] & self._is_reachable[right]
        active = np.flatnonzero(is_valid)
        i = left[active] * self._first.shape[1]
        j = right[active] * self._first.shape[1]
        while len(active):
            left_score = self._next_score.flat[i]
            right_score = self._next_score.flat[j]
            boundary_key = (
                self._last.flat[i].astype(np.int64) * self._size + self._first.flat[j]
            )
            boundary_score = self._merge_scores[self._merges.get_indexer(boundary_key)]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[active[merges_across]] = False
            pending = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            active = active[pending]
            i = (i + (left_score >= right_score))[pending]
            j = (j + (left_score < right_score))[pending]
        return is_valid
