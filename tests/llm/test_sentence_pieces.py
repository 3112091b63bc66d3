import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from sentencepiece import SentencePieceProcessor

from starwharf.llm.piece_lattice import Lattice, Vocabulary, load_lattice
from starwharf.llm.sentence_pieces import (
    DEFAULT_MODEL,
    viterbi_states,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    make_prose,
    make_edge_case_text,
    edge_case_texts,
)
from tests.support import assert_rows_equal

MODEL_BYTES = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_BYTES)


def tokenize_with_lattice(texts: list[str]) -> list[list[int]]:
    lattice = load_lattice(MODEL_BYTES)
    return (
        lattice.tokenize(pa.array(lattice.vocabulary.normalize(pa.array(texts))))
        .by_text()
        .to_pylist()
    )


def build_reference_rows(rows: list[tuple]) -> list[tuple]:
    encoded = [
        (doc_id, text or "", REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in rows
    ]
    return [
        (doc_id, ids, len(ids), REFERENCE_TOKENIZER.decode(ids) == text)
        for doc_id, text, ids in encoded
    ]


@settings(max_examples=150)
@given(edge_case_texts)
def test_lattice_matches_reference_tokenizer(text):
    assert tokenize_with_lattice([text]) == [REFERENCE_TOKENIZER.encode(text)]


def test_lattice_matches_reference_tokenizer_on_concatenated_pieces():
    rng = Random(0)
    pieces = list(load_lattice(MODEL_BYTES).vocabulary.ids)
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, None])], k=6))
        for _ in range(5000)
    ]
    texts += [text.replace(" ", "") for text in texts]
    assert tokenize_with_lattice(texts) == REFERENCE_TOKENIZER.encode(
        texts, num_threads=1
    )


def test_best_path_maximizes_total_unigram_score():
    vocabulary = Vocabulary(MODEL_BYTES)
    vocabulary.scores = -np.random.default_rng(0).uniform(1, 9, len(vocabulary.scores))
    lattice = Lattice(vocabulary)
    text = " " + make_prose(Random(0), 100).replace("\n", " ")
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        piece_ids = {
            start: vocabulary.ids.get(text[start:end])
            for start in range(max(end - 16, 0), end)
        }
        best_scores.append(
            max(
                best_scores[start] + vocabulary.scores[piece_id]
                for start, piece_id in piece_ids.items()
                if piece_id
            )
        )
    assert vocabulary.scores[
        lattice.tokenize(pa.array([text])).ids
    ].sum() == pytest.approx(best_scores[-1])
    (head, _), (tail, _) = lattice.transfer_matrices(
        [(text, 0, 301), (text, 301, len(text))]
    )
    assert (head.T + tail).max() == pytest.approx(best_scores[-1])


@pytest.mark.parametrize("count", [1, 2, 3, 5, 6, 7])
def test_viterbi_states_match_brute_force(count):
    rng = np.random.default_rng(count)
    sizes = [1, *rng.integers(1, 4, count)]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states: tuple) -> float:
        return sum(
            matrix[prev_state, state]
            for matrix, prev_state, state in zip(matrices, (0, *states), states)
        )

    assert tuple(viterbi_states(matrices)) == max(
        product(*map(range, sizes[1:])), key=score_path
    )


def test_chunked_encoding_matches_reference_when_boundaries_split_pieces(
    frame, as_if_large
):
    rng = Random(0)
    texts = [
        make_prose(rng, 200),
        "".join(rng.choices("acgt", k=900)),
        "a" * 701,
        " " * 333,
        "=" * 500 + "-" * 77,
    ]
    texts += [make_edge_case_text(rng, length) for length in range(10, 400, 13)] + [
        "x",
        "𝄞" * 100,
        "a▁b " * 40,
    ]
    rows = list(enumerate(texts))
    assert_rows_equal(
        encode_pieces(frame(DOCS_SCHEMA, *rows), chunk_chars=37, giant_bytes=0),
        build_reference_rows(rows),
    )


def test_edge_case_documents_round_trip(frame, cluttered):
    rows = make_edge_case_documents()
    rows += [(None, rows[11][1])] * 2
    encoded = encode_pieces(cluttered(rows))
    assert_rows_equal(encoded, build_reference_rows(rows))
    assert_rows_equal(
        decode_pieces(encoded), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decodes_null_special_and_invalid_ids(frame):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    invalid_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, [1, *word_ids, 2]),
        (3, [*word_ids, None, -1, 10**6, invalid_byte_id]),
    ]
    encoded = frame("doc_id long, ids array<int>", *rows)
    assert_rows_equal(
        decode_pieces(encoded), [(1, ""), (2, "word"), (3, "word" + 3 * " ⁇ " + "�")]
    )
