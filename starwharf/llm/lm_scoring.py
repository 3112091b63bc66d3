"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

A document's score is the sum of the log-probabilities of its words, each conditioned on its left and right
context. Words are split on ASCII whitespace and identified by 64-bit hashes. The `WindowNetwork` predicts
a word's leaf, and corpus counts give its probability within that leaf. The most frequent words each have
their own leaf. Rare words share one, and their counts stay in a DataFrame that is joined, never collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from starwharf.llm.arrays import list_array, run_lengths, struct_array
from starwharf.llm.documents import sanitize_text
from starwharf.llm.tasks import ship_library, iter_text_slices, make_text_udf
from starwharf.llm.window_network import (
    INPUT_VOCAB_SIZE,
    NUM_LEAVES,
    CONTEXT_RADIUS,
    WindowNetwork,
)
from starwharf.llm.words import Words
from starwharf.sources.scratch import materialize

# A frequent word has a relative frequency above 1 / MAX_FREQUENT_WORDS, which bounds the vocabulary size.
MAX_FREQUENT_WORDS = 1 << 22
BATCH_TOKENS = 4096

# Input id 0 pads both ends of a text. The next ids are suffix buckets for words outside the input vocabulary.
_SUFFIX_BUCKETS = 2039
_STATE_PARTS = 64


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary in which symbol 0 covers all rare words, followed by the frequent `words` by descending count."""

    words: np.ndarray
    symbol_counts: np.ndarray

    @cached_property
    def leaves(self) -> np.ndarray:
        """Each symbol's leaf index, which increments per symbol but is capped by the cumulative frequency."""
        target_leaves = (
            (np.cumsum(self.symbol_counts) - self.symbol_counts)
            * NUM_LEAVES
            // self.symbol_counts.sum()
        )
        symbols = np.arange(len(target_leaves))
        return (np.minimum.accumulate(target_leaves - symbols) + symbols).astype(
            np.int16
        )

    @cached_property
    def leaf_counts(self) -> np.ndarray:
        return np.bincount(self.leaves, self.symbol_counts, NUM_LEAVES)

    @cached_property
    def log_share_of_leaf(self) -> np.ndarray:
        return np.log(self.symbol_counts / self.leaf_counts[self.leaves])

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    def symbols(self, words: Words) -> np.ndarray:
        return self._index.get_indexer(words.hashes.view(np.int64)) + 1

    def contexts(self, words: Words, symbols: np.ndarray) -> np.ndarray:
        """Return the input ids of each word's context window within its text. The word itself is masked."""
        text_bytes = np.frombuffer(words.data, np.uint8)
        suffixes = (
            text_bytes[np.maximum(words.ends - 2, words.starts)].astype(np.int64) * 256
            + text_bytes[words.ends - 1]
        )
        in_vocab = (symbols > 0) & (_SUFFIX_BUCKETS + symbols < INPUT_VOCAB_SIZE)
        positions = np.arange(len(symbols)) + CONTEXT_RADIUS * (words.text_of + 1)
        padded = np.zeros(
            len(symbols) + CONTEXT_RADIUS * (len(words.counts) + 1), np.int64
        )
        padded[positions] = np.where(
            in_vocab, _SUFFIX_BUCKETS + symbols, 1 + suffixes % _SUFFIX_BUCKETS
        )
        return np.stack(
            [
                padded[positions + offset]
                for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
                if offset
            ],
            axis=1,
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A masked language model. `rare_counts` holds (word, count); rare and unseen words get add-one smoothing."""

    lexicon: Lexicon
    network: WindowNetwork
    rare_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, log_likelihood, perplexity) for each row, using natural logarithms.

        A text with no words has likelihood 1 and null perplexity. Ids do not affect the score, so nulls and
        duplicates are allowed. Texts are not truncated, other columns are ignored, and empty input yields no rows.
        """
        spark = docs.sparkSession
        model_broadcast = spark.sparkContext.broadcast((self.lexicon, self.network))
        score_udf = make_text_udf(
            spark,
            partial(_score_texts, model_broadcast),
            "n_tokens long, predicted double, rare array<long>",
        )
        scored = docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            score_udf(sanitize_text()).alias("out"),
        )
        scored = materialize(scored.select("row", "doc_id", "out.*"))
        # Rare words cannot be hot keys in the join, and the sums are partially aggregated before the shuffle.
        rare_matches = scored.select("row", explode("rare").alias("word")).join(
            self.rare_counts, "word"
        )
        corrections = rare_matches.groupBy("row").agg(
            F.sum(log1p("count")).alias("credit")
        )
        log_likelihood = col("predicted") + coalesce("credit", lit(0.0))
        perplexity = exp(try_divide(-log_likelihood, "n_tokens"))
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            perplexity.alias("perplexity"),
        )


def train_language_model(
    docs: DataFrame, epochs: int = 1, n_folds: int = 3, learning_rate: float = 0.1
) -> MaskedLanguageModel:
    """Build the vocabulary from word counts and train on every token once per epoch.

    Each epoch processes the documents in `n_folds` folds. Each task trains a network replica on its partition
    of a fold, and Spark averages the replicas weighted by token count (McDonald et al., 2010). The weights thus
    depend slightly on the input partitioning. An empty corpus yields a model that treats every word as unseen.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_folds)).alias("fold"),
        sanitize_text().alias("text"),
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_words = counts.agg(coalesce(F.sum("count"), lit(0)), count("*")).first()
    is_frequent = col("count") > max(n_tokens // MAX_FREQUENT_WORDS, 1)
    frequent = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    frequent_counts = frequent["count"].to_numpy()
    rare_mass = n_tokens - frequent_counts.sum() + n_words - len(frequent) + 1
    lexicon = Lexicon(
        frequent["word"].to_numpy(), np.concatenate([[rare_mass], frequent_counts])
    )

    lexicon_broadcast = spark.sparkContext.broadcast(lexicon)
    network = WindowNetwork.untrained(lexicon.leaf_counts)
    for step in range(epochs * n_folds):
        network = _train_fold(
            texts.where(col("fold") == step % n_folds).select("text"),
            lexicon_broadcast,
            network,
            learning_rate,
        )
    return MaskedLanguageModel(lexicon, network, counts.where(~is_frequent))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = run_lengths(
            np.sort(
                np.concatenate(
                    [Words(chunk).hashes for chunk in iter_text_slices(batch["text"])]
                )
            )
        )
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _train_fold(
    texts: DataFrame, lexicon: Broadcast, network: WindowNetwork, learning_rate: float
) -> WindowNetwork:
    state_broadcast = texts.sparkSession.sparkContext.broadcast(network.state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = WindowNetwork(state_broadcast.value.copy())
        rng = np.random.default_rng(0)
        n_tokens = 0
        for words in (
            Words(chunk)
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            symbols = lexicon.value.symbols(words)
            contexts = lexicon.value.contexts(words, symbols)
            leaves = lexicon.value.leaves[symbols]
            for minibatch in _split_minibatches(rng.permutation(len(symbols))):
                replica.learn(contexts[minibatch], leaves[minibatch], learning_rate)
            n_tokens += len(symbols)
        if n_tokens:
            parts = [
                part.tobytes()
                for part in np.array_split(replica.state.ravel(), _STATE_PARTS)
            ]
            yield pa.record_batch(
                {
                    "part": np.arange(_STATE_PARTS),
                    "tokens": [n_tokens] * _STATE_PARTS,
                    "state": parts,
                }
            )

    replica_states = texts.mapInArrow(
        train_partition, "part long, tokens long, state binary"
    )
    parts = sorted(
        replica_states.groupBy("part")
        .applyInArrow(_average_weights, "part long, state binary")
        .collect()
    )
    state_broadcast.unpersist()
    averaged = np.frombuffer(b"".join(state for _, state in parts), np.float32)
    return WindowNetwork(averaged.reshape(network.state.shape)) if parts else network


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = 0.0, 0
    for replica in (row for batch in batches for row in batch.to_pylist()):
        weighted_sum += replica["tokens"] * np.frombuffer(
            replica["state"], np.float32
        ).astype(np.float64)
        n_tokens += replica["tokens"]
    yield pa.record_batch(
        {
            "part": [replica["part"]],
            "state": [(weighted_sum / n_tokens).astype(np.float32).tobytes()],
        }
    )


def _score_texts(shared: Broadcast, texts: pa.Array) -> pa.StructArray:
    """Score each text, treating all of its `rare` words as unseen."""
    (lexicon, network), words = shared.value, Words(texts)
    symbols = lexicon.symbols(words)
    contexts = lexicon.contexts(words, symbols)
    leaves = lexicon.leaves[symbols]
    log_probs = lexicon.log_share_of_leaf[symbols]
    rare_indices = np.flatnonzero(symbols == 0)
    log_probs[rare_indices] -= np.log(lexicon.symbol_counts[0])
    for minibatch in _split_minibatches(np.arange(len(symbols))):
        log_probs[minibatch] += network.log_probabilities(
            contexts[minibatch], leaves[minibatch]
        )
    return struct_array(
        n_tokens=words.counts,
        predicted=np.bincount(words.text_of, log_probs, len(texts)).astype(np.float64),
        rare=list_array(
            words.hashes[rare_indices].view(np.int64),
            np.searchsorted(rare_indices, words.first),
        ),
    )


def _split_minibatches(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + BATCH_TOKENS]
        for start in range(0, len(indices), BATCH_TOKENS)
    ]
