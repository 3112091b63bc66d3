"""Exact Jaccard similarity self-join that avoids comparing all pairs or collecting a set into one row.

Candidates are generated by prefix filtering: with tokens ordered by ascending frequency, two similar sets
must share a token in their prefixes (Xiao, Wang, Lin and Yu, 2008). The most frequent tokens sort last, so
they generate no candidates. A bitmap filter then prunes most candidates (Sandes, Teodoro and Melo, 2020),
and the intersection size is computed only for the remaining pairs.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, pmod, struct

from starwharf.operators.joins import lookup_join
from starwharf.operators.running import with_global_row_number
from starwharf.sources.scratch import materialize

_BITMAP_WORDS = 4


def similar_sets(
    tokens_df: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return (set_a, set_b, shared, similarity) for all pairs at or above `threshold`, with set_a < set_b.

    `tokens_df` must have non-null set_id and token columns. Duplicate rows are dropped, and sets with fewer
    than `min_size` tokens are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    tokens_df = materialize(tokens_df.distinct())
    candidates_df = _find_candidate_pairs(_rank_tokens(tokens_df, min_size), threshold)
    return (
        candidates_df.join(
            tokens_df.selectExpr("set_id AS small_id", "token"), "small_id"
        )
        .join(
            tokens_df.selectExpr("set_id AS large_id", "token"),
            ["large_id", "token"],
            "left_semi",
        )
        .groupBy(candidates_df.columns)
        .agg(count("*").alias("shared"))
        .filter("shared >= needed")
        .selectExpr(
            "least(small_id, large_id) AS set_a",
            "greatest(small_id, large_id) AS set_b",
            "shared",
            "shared / (both_sizes - shared) AS similarity",
        )
    )


def _rank_tokens(df: DataFrame, min_size: int) -> DataFrame:
    """Rank each set's tokens by ascending frequency and attach the set's size and bitmap.

    `ahead` counts the current token and those ranked after it. Each token toggles one bit, so the Hamming
    distance between two bitmaps never exceeds the size of the sets' symmetric difference.
    """
    counts_df = df.groupBy("token").agg(count("*").alias("sets"))
    indexed_df = with_global_row_number(
        lookup_join(df, counts_df, ["token"]), ["set_id", "sets", "token"], "position"
    )
    word_exprs = (
        f"bit_xor(IF(bit DIV 64 = {word}, shiftleft(1L, bit), 0))"
        for word in range(_BITMAP_WORDS)
    )
    set_stats_df = (
        indexed_df.withColumn("bit", pmod(F.hash("token"), 64 * _BITMAP_WORDS))
        .groupBy("set_id")
        .agg(
            count("*").alias("size"),
            F.max("position").alias("last"),
            array(*map(expr, word_exprs)).alias("bitmap"),
        )
    )
    ranked_df = lookup_join(
        indexed_df, set_stats_df.filter(col("size") >= min_size), ["set_id"], "inner"
    )
    return ranked_df.selectExpr(
        "set_id", "token", "size", "bitmap", "last - position + 1 AS ahead"
    )


def _find_candidate_pairs(ranked_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs, with the minimum overlap required to meet the threshold in `needed`."""

    def ceil_fraction_sql(size_col: str, fraction: Fraction) -> str:
        return f"({fraction.numerator} * {size_col} + {fraction.denominator - 1}) DIV {fraction.denominator}"

    def select_prefix_tokens(alias: str, min_overlap_ratio: Fraction) -> DataFrame:
        prefix_df = ranked_df.filter(
            f"ahead >= {ceil_fraction_sql('size', min_overlap_ratio)}"
        )
        return prefix_df.select(
            "token", struct("set_id", "size", "ahead", "bitmap").alias(alias)
        )

    overlap_ratio = threshold / (1 + threshold)
    hamming_sql = " + ".join(
        f"bit_count(small.bitmap[{n}] ^ large.bitmap[{n}])"
        for n in range(_BITMAP_WORDS)
    )
    return (
        select_prefix_tokens("large", threshold)
        .join(select_prefix_tokens("small", 2 * overlap_ratio), "token")
        .filter("(small.size, small.set_id) < (large.size, large.set_id)")
        .withColumn("both_sizes", expr("small.size + large.size"))
        .withColumn("needed", expr(ceil_fraction_sql("both_sizes", overlap_ratio)))
        .filter(
            f"least(small.ahead, large.ahead) >= needed AND {hamming_sql} <= both_sizes - 2 * needed"
        )
        .selectExpr(
            "small.set_id AS small_id",
            "large.set_id AS large_id",
            "both_sizes",
            "needed",
        )
        .distinct()
    )
