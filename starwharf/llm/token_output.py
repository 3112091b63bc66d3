"""Write and read a corpus as a single stream of token ids in document order.

    <path>/ids/*.bin    the stream, split into `token_files` at document boundaries
    <path>/documents/   Parquet index of (doc_id, part, file, offset, n_tokens); parts are numbered in stream order

Each task attempt writes to a unique file name, and Spark commits the index rows of only one attempt. Only
files listed in the index belong to the corpus, so executor loss cannot drop or duplicate a document.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, xxhash64

from starwharf.llm.arrays import lengths_to_offsets
from starwharf.llm.byte_bpe import DEFAULT_TOKENIZER, load_tokenizer
from starwharf.llm.documents import sanitize_text
from starwharf.llm.segments import broadcast_vocabulary
from starwharf.llm.tasks import batch_ranges, ship_library, iter_text_slices
from starwharf.llm.token_files import CHUNK_IDS, TokenFile, TokenFileWriter
from starwharf.sources.files import SharedPath

_IDS_PER_BATCH = 1 << 20


def write_token_ids(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Tokenize every row, append `end_id` and write the token ids to a new directory in ascending doc_id order.

    Null or empty text produces only `end_id`. Null doc_ids sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. A long text can span any number of chunks. Other columns are ignored,
    and empty input produces a corpus with no token files.
    """
    spark = docs.sparkSession
    ship_library(spark)
    definition = broadcast_vocabulary(spark, tokenizer_path, DEFAULT_TOKENIZER)
    base_uri = SharedPath(spark, path).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        tokenize = load_tokenizer(definition.value)
        partition_id = TaskContext.get().partitionId()
        filename = f"part-{partition_id:06d}-{uuid4().hex}.bin"
        with TokenFileWriter(f"{base_uri}/ids/{filename}", chunk_ids) as writer:
            for batch in chain([first_batch], batches):
                batch_offset, lengths = writer.n_ids, []
                for tokenized in map(tokenize, iter_text_slices(batch["text"])):
                    doc_offsets = tokenized.ids_before(tokenized.text_offsets)
                    writer.append(np.insert(tokenized.ids, doc_offsets[1:], end_id))
                    lengths += (np.diff(doc_offsets) + 1).tolist()
                file_columns = {
                    "part": [partition_id] * len(batch),
                    "file": [filename] * len(batch),
                }
                range_columns = {
                    "offset": batch_offset + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **file_columns, **range_columns}
                )

    sorted_df = docs.select("doc_id", sanitize_text().alias("text")).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    id_type = sorted_df.schema["doc_id"].dataType.simpleString()
    index_df = sorted_df.mapInArrow(
        write_partition,
        f"doc_id {id_type}, part long, file string, offset long, n_tokens long",
    )
    index_df.write.parquet(f"{path}/documents")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for every stored document, including its end token.

    `start` is the document's token offset in the stream, and `ids` are little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    base_uri = SharedPath(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batch_ranges(
                batch["n_tokens"].to_numpy(), _IDS_PER_BATCH
            ):
                rows, ids = batch[start:end], []
                for filename, entries in groupby(rows.to_pylist(), itemgetter("file")):
                    with TokenFile(f"{base_uri}/ids/{filename}") as reader:
                        ids += [
                            reader.read(entry["offset"], entry["n_tokens"]).tobytes()
                            for entry in entries
                        ]
                yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", pa.array(ids, pa.binary())
                )

    index_df = spark.read.parquet(f"{path}/documents")
    part_sizes_df = index_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # The unpartitioned window is safe: there is one row per write task, regardless of the document count.
    part_offsets_df = part_sizes_df.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("first"),
    )
    doc_offsets_df = index_df.join(broadcast(part_offsets_df), "part").withColumn(
        "start", col("first") + col("offset")
    )
    # The index is far smaller than the token data, so partitioning by its size would give too few tasks.
    n_partitions = max(part_sizes_df.count(), spark.sparkContext.defaultParallelism)
    sorted_df = doc_offsets_df.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    id_type = index_df.schema["doc_id"].dataType.simpleString()
    return sorted_df.mapInArrow(
        read_partition, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )
