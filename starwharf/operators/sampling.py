"""Deterministic random sampling with exact sample sizes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from starwharf.operators.joins import lookup_join

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: Decimal, seed: int = 0
) -> DataFrame:
    """Sample exactly `fraction` of each stratum, rounded up, and add draw_no and stratum_size columns.

    Rows with the lowest hashes of the unique `key` are selected, so the result is independent of storage
    order. To avoid sorting an entire stratum, rows are bucketed evenly by the high bits of their hash.
    Cumulative bucket counts identify the buckets that contribute to the sample, and only those are ranked.
    """
    key_hash = xxhash64(key, lit(seed))
    bucket = struct(
        struct(*strata).alias("stratum"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("number"),
    )
    hashed_df = df.withColumns({"_lot": key_hash, "_bucket": bucket})
    sample_size = ceil(col("stratum_size") * fraction)
    stratum_window = Window.partitionBy("_bucket.stratum")
    buckets_df = (
        hashed_df.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            F.sum("count").over(stratum_window).alias("stratum_size"),
            (
                F.sum("count").over(stratum_window.orderBy("_bucket.number"))
                - col("count")
            ).alias("_drawn_before"),
        )
        .filter(col("_drawn_before") < sample_size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_bucket").orderBy("_lot", key)
    )
    return (
        lookup_join(hashed_df, buckets_df, ["_bucket"], "inner")
        .select(
            *df.columns,
            (col("_drawn_before") + rank_in_bucket).alias("draw_no"),
            "stratum_size"
        )
        .filter(col("draw_no") <= sample_size)
    )
