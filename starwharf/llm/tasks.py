"""Helpers for running vectorized code on executors over size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starwharf.llm.arrays import lengths_to_offsets, run_lengths
from starwharf.sources.files import SharedPath
from starwharf.sources.scratch import scratch_dir

SLICE_BYTES = 1 << 19
BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("starwharf", files("starwharf"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith((".py", ".json")):
                archive.writestr(name, entry.read_bytes())
    target = SharedPath(spark, f"{scratch_dir(spark, 'library')}.zip")
    target.publish(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for steps whose results are materialized."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def batch_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, end) ranges. Only its last item can push a batch over `target_size`."""
    _, lengths = run_lengths(lengths_to_offsets(sizes)[:-1] // target_size)
    return pairwise(lengths_to_offsets(lengths).tolist())


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` bytes each, without splitting any text."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        for start, end in batch_ranges(pc.binary_length(chunk).to_numpy(), slice_bytes):
            yield chunk[start:end]


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `batch_fn`, which takes non-null texts and returns one value per text.

    Arrow batches are allocated off-heap, and Python workers are reused across tasks. To bound memory usage,
    batches are capped at `BATCH_BYTES` unless the session configures a size, and workers release unused memory.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                batch_fn(text_slice)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return values

    return arrow_udf(apply_in_slices, return_type)
