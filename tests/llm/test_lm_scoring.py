import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starwharf.llm.lm_scoring import Lexicon, train_language_model
from starwharf.llm.window_network import INPUT_VOCAB_SIZE, NUM_LEAVES, WindowNetwork
from starwharf.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, make_edge_case_documents
from tests.support import assert_rows_equal


def make_random_network() -> WindowNetwork:
    network = WindowNetwork.untrained(np.ones(NUM_LEAVES))
    return WindowNetwork(
        network.state + np.random.default_rng(0).normal(0, 0.2, network.state.shape)
    )


def sample_markov_chain(rng: Random, length: int) -> list[str]:
    """Sample words from a Markov chain in which each word has two possible successors."""
    word_id = rng.randrange(40)
    return [
        f"w{(word_id := (3 * word_id + rng.randint(1, 2)) % 40)}" for _ in range(length)
    ]


def test_leaf_probabilities_sum_to_one():
    log_probs = make_random_network().log_probabilities(
        np.tile([5, 0, 77, 5], (NUM_LEAVES, 1)), np.arange(NUM_LEAVES)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_difference():
    rng = np.random.default_rng(1)
    network = make_random_network()
    contexts = rng.integers(0, INPUT_VOCAB_SIZE, (200, 4)) // 100
    leaves = rng.integers(0, NUM_LEAVES, 200)
    step = 1e-6 * rng.normal(size=network.state.shape[1])
    loss_minus, loss_plus = (
        -WindowNetwork(network.state + d).log_probabilities(contexts, leaves).sum()
        for d in (-step, step)
    )
    assert network.gradient(contexts, leaves) @ step == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-5
    )


def test_context_excludes_target_word_and_other_documents():
    words = Words(pa.array(["a b c", "", "d"]))
    lexicon = Lexicon(words.hashes.view(np.int64), np.ones(5, int))
    contexts = lexicon.contexts(words, lexicon.symbols(words))
    a = contexts[2, 0]
    b = contexts[0, 2]
    c = contexts[0, 3]
    assert len({0, a, b, c}) == 4
    assert contexts.tolist() == [[0, 0, b, c], [0, a, c, 0], [a, b, 0, 0], [0, 0, 0, 0]]


def test_held_out_text_is_scored_with_bidirectional_context(frame):
    rng = Random(0)
    docs = frame(
        DOCS_SCHEMA,
        *((n, " ".join(sample_markov_chain(rng, 500))) for n in range(1200)),
    ).coalesce(2)
    held_out_words = sample_markov_chain(rng, 500)
    eval_docs = frame(
        DOCS_SCHEMA,
        (1, " ".join(held_out_words)),
        (2, " ".join(rng.sample(held_out_words, 500))),
    )
    original, shuffled = (
        train_language_model(docs).score(eval_docs).orderBy("doc_id").collect()
    )
    # A unidirectional model cannot achieve a perplexity below 2 on this chain.
    assert original.perplexity < 1.5
    assert shuffled.perplexity > 40


def test_untrained_model_scores_by_unigram_counts(frame, as_if_large):
    model = train_language_model(
        frame(DOCS_SCHEMA, (1, "a a a b"), (2, "b once twice")), epochs=0
    )
    # Unigram probabilities: 0.3 for "a", 0.2 for "b", 0.2 for each rare word and 0.1 for an unseen word.
    scores = (
        model.score(frame(DOCS_SCHEMA, (1, "a b"), (2, "once once never")))
        .orderBy("doc_id")
        .collect()
    )
    assert [math.exp(row.log_likelihood) for row in scores] == pytest.approx(
        [0.3 * 0.2, 0.2 * 0.2 * 0.1], 1e-5
    )


def test_scores_edge_case_documents(cluttered):
    rows = make_edge_case_documents()
    scores = train_language_model(cluttered(rows)).score(cluttered(rows))
    summary = scores.selectExpr(
        "doc_id",
        "n_tokens",
        "log_likelihood BETWEEN -1e9 AND -1e-9",
        "perplexity IS NULL",
    )
    word_counts = [(doc_id, len(brute_force.words(text))) for doc_id, text in rows]
    assert_rows_equal(
        summary,
        [(doc_id, count, count > 0, count == 0) for doc_id, count in word_counts],
    )
