import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starwharf.llm.byte_bpe import DEFAULT_TOKENIZER, load_tokenizer
from starwharf.llm.token_files import TokenFile, TokenFileWriter
from starwharf.llm.token_output import read_token_ids, write_token_ids
from tests.llm.corpora import (
    make_edge_case_documents,
    make_prose,
    make_edge_case_text,
    edge_case_texts,
)
from tests.support import sort_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_BYTES = (TOKENIZER_DIR / DEFAULT_TOKENIZER).read_bytes()


@settings(max_examples=300)
@given(st.lists(edge_case_texts, max_size=4))
def test_segmented_encoding_matches_full_text_encoding(library_ids, texts):
    tokenized = load_tokenizer(TOKENIZER_BYTES)(pa.array(texts, pa.string()))
    assert tokenized.by_text().to_pylist() == list(map(library_ids, texts))


def test_full_cache_does_not_change_token_ids(library_ids, monkeypatch):
    monkeypatch.setattr(load_tokenizer(TOKENIZER_BYTES), "cache_bytes", 5000)
    for text in (make_prose(Random(seed), 300) for seed in range(3)):
        assert load_tokenizer(TOKENIZER_BYTES)(
            pa.array([text])
        ).ids.tolist() == library_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = TOKENIZER_DIR / "word_bpe_49k.json"
    text = make_edge_case_text(Random(0), 300)
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert load_tokenizer(path.read_bytes())(pa.array([text])).ids.tolist() == expected


@pytest.mark.parametrize("count", [0, 1, 64, 1000])
def test_token_file_supports_range_reads(tmp_path, count):
    ids = np.random.default_rng(0).integers(0, 2**32, count, dtype=np.uint32)
    path = f"file:{tmp_path}/new/ids.bin"
    with TokenFileWriter(path, chunk_ids=64) as writer:
        for batch in np.array_split(ids, 7):
            writer.append(batch)
    with TokenFile(path) as file:
        for start in range(0, count + 1, 37):
            assert np.array_equal(
                file.read(start, min(150, count - start)), ids[start : start + 150]
            )
        with pytest.raises(IndexError):
            file.read(count, 1)


def test_plane_encoding_compresses_better_than_plain_zstd(tmp_path):
    ids = np.random.default_rng(0).integers(0, 50_000, 200_000, dtype=np.uint32)
    with TokenFileWriter(str(tmp_path / "ids.bin")) as writer:
        writer.append(ids)
    assert (tmp_path / "ids.bin").stat().st_size < 0.85 * len(
        zstandard.compress(ids.tobytes())
    )


def test_rejects_incomplete_file_after_failed_write(tmp_path):
    path = str(tmp_path / "ids.bin")
    with pytest.raises(InterruptedError), TokenFileWriter(path, chunk_ids=4) as writer:
        writer.append(np.arange(10))
        raise InterruptedError
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(path)


def test_edge_cases_round_trip_in_order_and_orphan_file_is_ignored(
    spark, cluttered, library_ids, tmp_path, as_if_large
):
    rng = Random(0)
    rows = make_edge_case_documents() + [
        (doc_id, make_prose(rng, 40)) for doc_id in rng.sample(range(900), 200)
    ]
    write_token_ids(cluttered(rows), str(tmp_path), end_id=50256, chunk_ids=500)
    (tmp_path / "ids" / "part-000000-lost-attempt.bin").write_bytes(b"half a file")
    stored_rows = read_token_ids(spark, str(tmp_path)).orderBy("start").collect()

    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*library_ids(text), 50256]) for doc_id, text in rows
    )
    assert [(row.doc_id,) for row in stored_rows] == sort_rows(
        (doc_id,) for doc_id, _ in rows
    )
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(ids) for _, ids in actual]
    ).tolist()
    assert len(list((tmp_path / "ids").iterdir())) > 4
