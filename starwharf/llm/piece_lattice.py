"""Batched Viterbi search over the lattice of a SentencePiece vocabulary.

The lattice expects normalized text, with the model's space symbol replaced by a plain space.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starwharf.llm.arrays import (
    lengths_to_offsets,
    pack,
    positions_in_group,
    concat_ranges,
    unpack,
    unpack_lists,
)
from starwharf.llm.piece_merges import MergeWeights
from starwharf.llm.segments import SegmentTokenizer, byte_pairs
from starwharf.llm.tasks import batch_ranges

SPACE_SYMBOL = "▁"
# Sentinels: a Unicode noncharacter that is in no vocabulary, and a value above the largest code point.
_GAP, _END_OF_TEXT = "\U0010ffff", 0x110000
_CODE_POINT_BITS = 21
_CHARS_PER_PASS = 1 << 17


class Vocabulary:
    """A SentencePiece model's vocabulary, with text normalization and decoding."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(len(processor)))
        pieces = [
            piece.replace(SPACE_SYMBOL, " ")
            for piece in processor.id_to_piece(piece_ids)
        ]
        is_byte = processor.is_byte(piece_ids)
        is_control = processor.is_control(piece_ids)
        is_special = np.any(
            [
                is_byte,
                is_control,
                processor.is_unknown(piece_ids),
                processor.is_unused(piece_ids),
            ],
            axis=0,
        )
        self.ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~is_special).tolist()
        }
        self.scores = np.array(processor.get_score(piece_ids))
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        self._adds_space = processor.normalize("a").startswith(SPACE_SYMBOL)

        surfaces = [
            b"" if control else piece.encode()
            for piece, control in zip(pieces, is_control)
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def normalize(self, texts: pa.Array) -> list[str]:
        return [
            self._library.normalize(text).replace(SPACE_SYMBOL, " ")
            for text in texts.to_pylist()
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Out-of-vocabulary ids are treated as the unknown piece."""
        ids, offsets = unpack_lists(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown
        ).astype(np.int32)
        data, byte_offsets = unpack(self._surfaces.take(ids))
        texts = pack(data, byte_offsets[offsets])
        if self._adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return texts.cast(pa.binary())


class Lattice:
    """A lattice that scores paths by summing edge weights: piece scores for unigram models, else `MergeWeights`.

    An out-of-vocabulary character gets its own edge, and uses byte fallback if the model has byte pieces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids = vocabulary.ids
        scores = vocabulary.scores
        self.longest = max(map(len, ids))
        # A BPE model stores its merge ranks as scores.
        is_bpe = np.array_equal(scores, scores.round())
        self._weigh = (
            MergeWeights(ids, scores) if is_bpe else lambda _, pieces: scores[pieces]
        )
        self._lengths = np.ones(len(scores), np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))

        prefixes = sorted(
            {piece[:length] for piece in ids for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._piece_at = np.array([ids.get(prefix, -1) for prefix in prefixes])

        self._bigrams = {prefix[-2:] for prefix in prefixes if len(prefix) > 1}
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[0x80:0xC0] = False
        for left, right in self._bigrams:
            self._may_cut[right.encode()[0], left.encode()[-1]] = False
        self.tokenize = SegmentTokenizer(self._barriers, self._encode)

    def states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Return (piece id, overhang past `boundary`) for each piece covering the character before `boundary`."""
        candidates = [
            (piece, end - boundary)
            for start in range(max(boundary - self.longest, 0), boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
            if (piece := self.vocabulary.ids.get(text[start:end])) is not None
        ]
        return candidates or [(self.vocabulary.unknown, 0)]

    def outline(self, text: str, start: int, end: int) -> str:
        """Shorten a chunk by eliding the text between the first and last positions that no piece spans.

        All paths agree on that text, so it would only add a constant to every entry of the transfer matrix.
        """

        def find_split_point(positions: range) -> int:
            return next(
                (
                    pos
                    for pos in positions
                    if text[pos - 1 : pos + 1] not in self._bigrams
                ),
                0,
            )

        head = find_split_point(range(start + 1, end))
        tail = find_split_point(range(end - 1, start, -1))
        return text[:head] + _GAP + text[tail:] if head < tail else text

    def transfer_matrices(
        self, chunks: list[tuple[str, int, int]]
    ) -> list[tuple[np.ndarray, list[int]]]:
        """For each (text, start, end), compute the best score from every state at `start` to every state at `end`.

        Each matrix is returned with the overhangs of the states at `end`.
        """
        entry_states = [self.states(text, start) for text, start, _ in chunks]
        exit_states = [np.array(self.states(text, end)).T for text, _, end in chunks]
        runs = [
            (chunk, piece, chunks[chunk][1] + skip)
            for chunk, states in enumerate(entry_states)
            for piece, skip in states
        ]
        matrices = [[] for _ in chunks]
        for low, high in batch_ranges(
            [len(chunks[chunk][0]) for chunk, _, _ in runs], _CHARS_PER_PASS
        ):
            batch = runs[low:high]
            texts = [chunks[chunk][0][begin:] for chunk, _, begin in batch]
            _, offsets, best_scores, last_pieces = self._forward(
                texts, [piece for _, piece, _ in batch]
            )
            for (chunk, _, begin), offset in zip(batch, offsets):
                pieces, overhangs = exit_states[chunk]
                ends = offset - begin + chunks[chunk][2] + overhangs
                matrices[chunk].append(
                    np.where(last_pieces[ends] == pieces, best_scores[ends], -np.inf)
                )
        return [
            (np.array(matrix), overhangs.tolist())
            for matrix, (_, overhangs) in zip(matrices, exit_states)
        ]

    def _barriers(self, data: np.ndarray) -> np.ndarray:
        """Return the character boundaries whose byte pair occurs in no piece. Every path passes through them."""
        return np.flatnonzero(self._may_cut.ravel()[byte_pairs(data)]) + 1

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = []
        for low, high in batch_ranges([len(text) for text in texts], _CHARS_PER_PASS):
            code_points, offsets, _, last_pieces = self._forward(
                texts[low:high], self.vocabulary.unknown
            )
            ends = self._backtrace(offsets, last_pieces)
            ids, id_counts = self._spell_out(last_pieces[ends], code_points[ends - 1])
            encoded += pack(
                ids, lengths_to_offsets(id_counts)[np.searchsorted(ends, offsets)]
            ).to_pylist()
        return encoded

    def _edges(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every edge, traversing the trie from all positions at once."""
        starts = np.flatnonzero(code_points != _END_OF_TEXT)
        nodes, edges = np.zeros(len(starts), np.int64), []
        for depth in range(self.longest):
            nodes = (
                self._trie.get_indexer(
                    nodes << _CODE_POINT_BITS | code_points[starts + depth]
                )
                + 1
            )
            pieces = self._piece_at[nodes]
            if depth == 0:
                pieces[pieces < 0] = self.vocabulary.unknown
            edges.append((starts[pieces >= 0], pieces[pieces >= 0]))
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
        return tuple(map(np.concatenate, zip(*edges)))

    def _forward(self, texts: list[str], prev_pieces) -> tuple[np.ndarray, ...]:
        """Run the Viterbi forward pass. Return code points, text offsets, and each position's best score and last piece."""
        sizes = [len(text) + 1 for text in texts]
        offsets = lengths_to_offsets(sizes)
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        code_points[offsets[1:] - 1] = _END_OF_TEXT
        starts, pieces = self._edges(code_points)
        steps = positions_in_group(sizes).astype(np.min_scalar_type(max(sizes)))[starts]
        order = np.argsort(steps, kind="stable")
        starts, pieces = starts[order], pieces[order]

        best_scores = np.full(len(code_points), -np.inf)
        last_pieces = np.full(len(code_points), self.vocabulary.unknown)
        best_scores[offsets[:-1]], last_pieces[offsets[:-1]] = 0, prev_pieces
        for low, high in pairwise(lengths_to_offsets(np.bincount(steps)).tolist()):
            start, piece = starts[low:high], pieces[low:high]
            end = start + self._lengths[piece]
            score = best_scores[start] + self._weigh(last_pieces[start], piece)
            is_better = score > best_scores[end]
            best_scores[end[is_better]], last_pieces[end[is_better]] = (
                score[is_better],
                piece[is_better],
            )
        return code_points, offsets, best_scores, last_pieces

    def _backtrace(self, offsets: np.ndarray, last_pieces: np.ndarray) -> np.ndarray:
        """Return the end position of every piece on the best paths."""
        on_path = np.zeros(len(last_pieces), bool)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        while len(positions):
            positions, starts = (
                positions[positions > starts],
                starts[positions > starts],
            )
            on_path[positions] = True
            positions = positions - self._lengths[last_pieces[positions]]
        return np.flatnonzero(on_path)

    def _spell_out(
        self, pieces: np.ndarray, last_code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters. Return the ids and the number of ids per input piece."""
        byte_ids = self.vocabulary.byte_ids
        id_counts = np.ones(len(pieces), np.int64)
        unknown = np.flatnonzero(
            (pieces == self.vocabulary.unknown) & (pieces != byte_ids[0])
        )
        utf8_bytes = [
            chr(code_point).encode()
            for code_point in last_code_points[unknown].tolist()
        ]
        id_counts[unknown] = list(map(len, utf8_bytes))
        ids = np.repeat(pieces, id_counts).astype(np.int32)
        ids[
            concat_ranges(lengths_to_offsets(id_counts)[unknown], id_counts[unknown])
        ] = byte_ids[np.frombuffer(b"".join(utf8_bytes), np.uint8)]
        return ids, id_counts


@lru_cache(maxsize=1)
def load_vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


@lru_cache(maxsize=1)
def load_lattice(model: bytes) -> Lattice:
    return Lattice(load_vocabulary(model))
