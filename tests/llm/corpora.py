"""Test corpora. All texts are synthetic, including the deliberately corrupted ones."""

from random import Random

from hypothesis import strategies

DOCS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"
ITEMS_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = "ka lo mi ren tu sa vel or ith an é ün que".split()
VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for b in _SYLLABLES for a in _SYLLABLES
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(VOCABULARY))]

# Texts built from characters that tokenizers and word splitters often mishandle.
_EDGE_CASE_FRAGMENTS = [
    *"ab sAt'1.,|#=\n\r\té中😀",
    "  ",
    "the",
    "'ll",
    "ing",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    "　",
    "<|endoftext|>",
]
edge_case_texts = strategies.lists(
    strategies.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=60
).map("".join)


def make_edge_case_text(rng: Random, n_fragments: int) -> str:
    return "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=n_fragments))


def sample_words(rng: Random, n_words: int) -> list[str]:
    return rng.choices(VOCABULARY, _WEIGHTS, k=n_words)


def make_prose(rng: Random, n_words: int) -> str:
    sentences = []
    while n_words > 0:
        length = min(rng.randint(4, 18), n_words)
        sentences.append(
            " ".join(sample_words(rng, length)).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_labelled_corpus(size: int, seed: int = 0) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and quality labels. About 25% are corrupted with uppercase, symbols or repeated words."""
    rng, docs, labels = Random(seed), [], []
    corruptions = [
        lambda word: f"{word.upper()}!",
        lambda word: f"{word} ##",
        lambda word: f"{word} {word} {word}",
    ]
    for doc_id in range(size):
        text = make_prose(rng, rng.randint(30, 300))
        is_good = rng.random() > 0.25
        docs.append(
            (
                doc_id,
                (
                    text
                    if is_good
                    else " ".join(map(rng.choice(corruptions), text.split()))
                ),
            )
        )
        labels.append((doc_id, int(is_good)))
    return docs, labels


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls, empty and very long texts, duplicate rows and ids, and unusual characters."""
    rng = Random(7)
    normal_text = make_prose(rng, 80)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\r\v\f"),
        (1004, "word"),
        (1005, "WORD"),
        (1006, normal_text),
        (1006, normal_text),
        (1006, make_prose(rng, 60)),
        (None, normal_text),
        (None, make_prose(rng, 40)),
        (None, None),
        (-5, make_prose(rng, 30_000)),
        (2**62, "ab " * 3000),
        (1007, "x" * 5000),
        (1008, make_edge_case_text(rng, 500)),
        (1009, "one line\n\n \none line\none line \n \n<b>|#"),
    ]
