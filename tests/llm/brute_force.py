"""Brute-force reference implementations used to verify the operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words((text or "").translate(_LOWER))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else [])


def links(
    texts: list[str | None], width: int = 5, percent: int = 80
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of texts that meets the threshold, keyed by their indices."""
    shingle_sets = [shingles(text, width) for text in texts]
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = (
            len(left & right)
            if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right))
            else 0
        )
        union_size = len(left) + len(right) - overlap
        if overlap and 100 * overlap >= percent * union_size:
            similarities[i, j] = overlap / union_size
    return similarities


def components(rows: list[tuple], width: int = 5, percent: int = 80) -> list[tuple]:
    """Find connected components, returning (doc_id, n_shingles, component_id) for each (doc_id, text) row."""
    component_by_index = [{index} for index in range(len(rows))]
    for i, j in links([text for _, text in rows], width, percent):
        if component_by_index[i] is not component_by_index[j]:
            component_by_index[i] |= component_by_index[j]
            for member in component_by_index[j]:
                component_by_index[member] = component_by_index[i]
    return [
        (
            doc_id,
            len(shingles(text, width)),
            min({rows[member][0] for member in component} - {None}, default=None),
        )
        for (doc_id, text), component in zip(rows, component_by_index)
    ]


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def contamination(
    rows: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Find n-gram overlaps between (doc_id, text) rows and (item_id, text) benchmark items.

    Return (doc_id, n_words, matched word positions, matched item ids) for each row.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for ngram in windows(tokens, min(window, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    report = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(windows(tokens, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        report.append(
            (doc_id, len(tokens), sorted(matched_positions), sorted(item_ids - {None}))
        )
    return report
