"""Count and ratio features for text quality scoring, and training label preparation."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, crc32, greatest, lit

from starwharf.llm.arrays import mix64, span_hashes, struct_array, window_hashes
from starwharf.llm.documents import sanitize_text
from starwharf.llm.tasks import make_text_udf
from starwharf.llm.words import WHITE_SPACE, Words

REPEAT_WINDOW = 8
FOLDS = 5

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_stops": "full stops and commas",
    "n_marks": "other ASCII punctuation",
    "n_lines": "lines that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
    "n_repeat_words": "words in windows of eight that the text has twice or more, the first included",
}

# Character classes to count. Each byte is assigned to the first class that contains it.
_CHAR_CLASSES = {
    "no_character": WHITE_SPACE + bytes(range(0x80, 0xC0)),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,",
    "n_marks": string.punctuation.encode(),
    "other": bytes(range(256)),
}
_CHAR_CLASS_BY_BYTE = bytes(
    [byte in members for members in _CHAR_CLASSES.values()].index(True)
    for byte in range(256)
)

# Maps each ratio to its (numerator, denominator).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_share": ("n_stops", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def text_counts(spark: SparkSession) -> Column:
    """Return a struct of `COUNTS` for the `text` column. Words and lines are compared by 64-bit hashes."""
    return make_text_udf(
        spark, _compute_text_counts, ", ".join(f"{name} long" for name in COUNTS)
    )(sanitize_text())


def measure(docs: DataFrame) -> DataFrame:
    """Return (doc_id, counts) for every row. All counts are zero for a null text."""
    return docs.select("doc_id", text_counts(docs.sparkSession).alias("counts"))


def derive_statistics(counts: Column) -> dict[str, Column]:
    """Return columns for the word count and the `RATIOS`, which are zero for a text without words."""
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def is_held_out() -> Column:
    """Check whether a row is in the 20% of ids held out from all training. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def training_rows(counts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return (doc_id, counts, quality) for the labeled rows outside the holdout set.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels. Rows and labels are deduplicated.
    """
    train_labels_df = labels_df.where(col("quality").isin(0, 1) & ~is_held_out())
    consistent_labels_df = (
        train_labels_df.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where("quality IN (0, 1)")
    )
    return (
        counts_df.join(consistent_labels_df, "doc_id")
        .select("doc_id", "counts", col("quality").cast("int"))
        .distinct()
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    # Salt hashes with the text index so they only match within the same text.
    salts = mix64(np.arange(1, len(texts) + 1, dtype=np.uint64))[words.text_of]
    salted_hashes = words.hashes ^ salts
    counts = {
        "n_words": words.counts,
        "n_distinct_words": words.per_text(~_is_duplicate(salted_hashes)),
        "n_stutters": words.per_text(
            np.flatnonzero(salted_hashes[1:] == salted_hashes[:-1])
        ),
        "n_repeat_words": words.per_text(_in_repeated_window(words, salted_hashes)),
        **_count_characters(words),
        **_count_lines(words, salts),
    }
    return struct_array(**{name: counts[name] for name in COUNTS})


def _count_characters(words: Words) -> dict[str, np.ndarray]:
    class_ids = np.frombuffer(words.data.translate(_CHAR_CLASS_BY_BYTE), np.uint8)
    starts = words.text_starts[:-1]
    class_counts = np.array(
        [
            np.add.reduceat(class_ids == class_id, starts, dtype=np.int32)
            for class_id in range(len(_CHAR_CLASSES))
        ],
        np.int64,
    )
    return {
        **dict(zip(_CHAR_CLASSES, class_counts)),
        "word_chars": class_counts[1:].sum(axis=0),
    }


def _count_lines(words: Words, salts: np.ndarray) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    next_word = np.searchsorted(words.starts, newlines)
    lines = np.flatnonzero(np.diff(next_word))
    first_words = next_word[lines]
    is_dup_line = _is_duplicate(
        span_hashes(words.data, newlines[lines] + 1, newlines[lines + 1])
        ^ salts[first_words]
    )
    return {
        "n_lines": words.per_text(first_words),
        "n_dup_lines": words.per_text(first_words[is_dup_line]),
    }


def _in_repeated_window(words: Words, salted_hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    repeated_starts = starts[
        pd.Series(window_hashes(salted_hashes, REPEAT_WINDOW)[starts])
        .duplicated(keep=False)
        .to_numpy()
    ]
    mask = np.zeros(len(salted_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    return pd.Series(hashes).duplicated().to_numpy()
