"""Byte-level BPE encoding with `tokenizers`, cached so cost scales with distinct words, not text length."""

import json
import os
import re
import string
from array import array
from functools import lru_cache, partial

import numpy as np
from tokenizers import Tokenizer

from starwharf.llm.segments import SegmentTokenizer, byte_pairs

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 192 << 20

# A matching segment is a single pre-token in which the byte-level alphabet remaps only the space.
_PLAIN_WORD = re.compile(" ?[A-Za-z]*")

# Non-ASCII whitespace as two- or three-byte UTF-8 sequences. U+180E was whitespace until Unicode 6.3.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(c).encode())
    for c in range(0x80, 0x3001)
    if chr(c).isspace() or c == 0x180E
]


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> SegmentTokenizer:
    """Load a tokenizer that matches the library's full-text ids, without special tokens, padding or truncation.

    Texts are split into segments only for plain byte-level tokenizers. Other tokenizers encode each text whole.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        return SegmentTokenizer(
            lambda _: np.empty(0, np.int64), partial(_encode_texts, tokenizer)
        )
    return SegmentTokenizer(
        partial(_find_cuts, _build_split_table(config)),
        partial(_encode_words, tokenizer),
        MAX_CACHE_BYTES,
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        array("i", encoding.ids).tobytes()
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_words(tokenizer: Tokenizer, segments: list[str]) -> list[bytes]:
    """Encode segments. Plain words go directly to the model, which takes a third of the full pipeline's time."""
    tokenize = tokenizer.model.tokenize
    plain_matches = list(map(_PLAIN_WORD.fullmatch, segments))
    fallback_ids = iter(
        _encode_texts(
            tokenizer,
            [
                segment
                for segment, is_plain in zip(segments, plain_matches)
                if not is_plain
            ],
        )
    )
    return [
        (
            array(
                "i", [token.id for token in tokenize(segment.replace(" ", "Ġ"))]
            ).tobytes()
            if is_plain
            else next(fallback_ids)
        )
        for segment, is_plain in zip(segments, plain_matches)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether text reaches the standard ByteLevel pre-tokenizer unchanged and no added token affects words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_conflicting_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _PLAIN_WORD.fullmatch(token["content"])
        for token in config["added_tokens"]
    )
    return is_standard and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_conflicting_token
    )


def _build_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that the pre-tokenizer always splits, regardless of context.

    No pre-token contains whitespace after non-whitespace, or punctuation after a letter or digit. The regex
    has no lookbehind and uses lookahead only after whitespace, so both sides can be encoded independently.
    """
    table = np.zeros((256, 256), bool)
    table[list(string.whitespace.encode()), ord("!") :] = True
    table[
        np.ix_(
            list(string.punctuation.encode()),
            list((string.ascii_letters + string.digits).encode()),
        )
    ] = True
    table = table.ravel()
    for token in config["added_tokens"]:
        table[byte_pairs(np.frombuffer(token["content"].encode(), np.uint8))] = False
    return table


def _find_cuts(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    split_points = np.flatnonzero(table[byte_pairs(data)]) + 1
    after_multibyte = np.flatnonzero(data[split_points - 1] >= 0x80)
    prev_bytes = sum(
        data.take(split_points[after_multibyte] - i - 1, mode="clip").astype(np.int32)
        << 8 * i
        for i in range(3)
    )
    return np.delete(
        split_points,
        after_multibyte[
            np.isin(prev_bytes, _MULTIBYTE_SPACES)
            | np.isin(prev_bytes & 0xFFFF, _MULTIBYTE_SPACES)
        ],
    )
