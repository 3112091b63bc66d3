"""Build each document's word shingle set, ordered by ascending corpus-wide document frequency.

Documents are hash-partitioned into blocks and shingles into buckets, both of bounded size. Each block sends
its distinct shingles and their counts to the buckets, which return frequencies in the same order. This avoids
skew and one row per shingle: a shingle found in a third of all documents still costs only one entry per block.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from starwharf.llm.arrays import (
    lengths_to_offsets,
    pack,
    run_lengths,
    sorted_distinct,
    unpack,
    window_hashes,
)
from starwharf.llm.documents import row_key, sanitize_text
from starwharf.llm.signatures import min_overlap, signatures
from starwharf.llm.tasks import ship_library, iter_text_slices
from starwharf.llm.words import Words

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 64
_SHINGLE_SET_SCHEMA = "copies long, size long, digest binary, rarity double, shared array<long>, signatures array<long>"


def shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (key, copies, size, digest, rarity, shared, signatures) for each distinct `row_key`.

    Shingles are 64-bit hashes, and `digest` is a hash of the whole set. `shared` excludes shingles unique to
    the document. `shared` and `signatures` are null if too few remain to reach `threshold_pct` similarity with
    any set. `rarity` is lowest for the most representative sets among similar ones.
    """
    spark = docs.sparkSession
    ship_library(spark)
    total_bytes = (
        docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    n_blocks = max(
        total_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
    )
    keyed_df = docs.select(row_key().alias("key"), sanitize_text().alias("text"))

    def group_by_block() -> GroupedData:
        """Build a new plan for each use to avoid self-join ambiguity. Spark still reuses the shuffle."""
        partitioned_df = keyed_df.withColumn(
            "block", pmod(xxhash64("key"), lit(n_blocks))
        ).repartition("block")
        return (
            partitioned_df.groupBy("block", "key", "text")
            .agg(count("*").alias("copies"))
            .groupBy("block")
        )

    requests_df = group_by_block().applyInArrow(
        lambda block: _build_frequency_requests(block, shingle_size, n_blocks),
        "sender long, bucket long, shingles binary, counts binary",
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, "sender long, bucket long, levels binary"
    )
    schema = StructType(
        [keyed_df.schema["key"], *StructType.fromDDL(_SHINGLE_SET_SCHEMA)]
    )
    cogrouped = group_by_block().cogroup(responses_df.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, responses: _summarize_shingle_sets(
            shingle_size, threshold_pct, block, responses
        ),
        schema,
    )


def _iter_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> Iterator[np.ndarray]:
    for text_slice in iter_text_slices(texts):
        words = Words(text_slice, lower_ascii=True)
        shingles = window_hashes(words.hashes, shingle_size)
        for start, end in pairwise(words.first.tolist()):
            if end - start >= shingle_size:
                yield sorted_distinct(shingles[start : end - shingle_size + 1])
            else:
                yield window_hashes(words.hashes[start:end], max(end - start, 1))


def _build_frequency_requests(
    block: pa.Table, shingle_size: int, n_buckets: int
) -> pa.Table:
    """Bucket a block's shingle counts by the high 32 bits of each hash, sending only the low 32 bits.

    Collisions within a bucket overestimate frequencies consistently across blocks, so no similar pair is missed.
    """
    shingles, counts = run_lengths(
        np.sort(np.concatenate(list(_iter_shingle_sets(block["text"], shingle_size))))
    )
    buckets, lengths = run_lengths((shingles >> 32) * n_buckets >> 32)
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "sender": np.full(len(buckets), block["block"][0].as_py()),
            "bucket": buckets.astype(np.int64),
            "shingles": pack(shingles.astype(np.uint32), offsets).cast(pa.binary()),
            "counts": pack(counts.astype(np.uint32), offsets).cast(pa.binary()),
        }
    )


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Compute each shingle's level as ceil(log2(document frequency)). Level 0 means it is in one document."""
    shingles, offsets = unpack(requests["shingles"].combine_chunks(), np.uint32)
    counts, _ = unpack(requests["counts"].combine_chunks(), np.uint32)
    codes, _ = pd.factorize(shingles)
    levels = np.ceil(np.log2(np.bincount(codes, counts))).astype(np.uint8)[codes]
    return requests.select(["sender", "bucket"]).append_column(
        "levels", pack(levels, offsets).cast(pa.binary())
    )


def _summarize_shingle_sets(
    shingle_size: int, threshold_pct: int, block: pa.Table, responses: pa.Table
) -> pa.Table:
    sets = list(_iter_shingle_sets(block["text"], shingle_size))
    sizes = [len(shingles) for shingles in sets]
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    response_levels, _ = unpack(responses.sort_by("bucket")["levels"].combine_chunks())
    all_levels = np.empty(len(all_shingles), np.uint8)
    all_levels[order] = np.repeat(response_levels, run_lengths(all_shingles[order])[1])

    rarity, shared, set_signatures = ([None] * len(sets) for _ in range(3))
    for row, (shingles, levels) in enumerate(
        zip(sets, np.split(all_levels, np.cumsum(sizes)))
    ):
        n_shared = np.count_nonzero(levels)
        if n_shared >= min_overlap(len(shingles), threshold_pct) > 0:
            shared_indices = np.argsort(levels, kind="stable")[-n_shared:]
            rarity[row] = np.exp2(-levels.astype(float)).mean()
            shared[row] = shingles[shared_indices].view(np.int64)
            set_signatures[row] = signatures(
                shingles[shared_indices],
                levels[shared_indices],
                len(shingles),
                threshold_pct,
            ).view(np.int64)
    return pa.table(
        {
            "key": block["key"],
            "copies": block["copies"],
            "size": pa.array(sizes, pa.int64()),
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "rarity": pa.array(rarity, pa.float64()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "signatures": pa.array(set_signatures, pa.list_(pa.int64())),
        }
    )
