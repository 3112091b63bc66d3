"""SentencePiece encoding and decoding, with large documents encoded by a parallel max-plus scan.

Encoding finds the best path through a lattice. A large document is split into chunks at fixed offsets, and
a path's state at each boundary is the piece that crosses it. Encoding then runs in three steps:

1. Compute each chunk's transfer matrix: the best score from every entry state to every exit state.
2. Combine a document's matrices in a balanced tree, which works because max-plus products are associative.
   A top-down pass over the tree then selects the best state at every boundary.
3. Tokenize each chunk independently between its entry and exit states.

A smaller document is a single chunk with known states, so it needs only the last step. The ids do not
depend on the chunk boundaries and match the SentencePiece library. User-defined symbols get no special handling.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
)

from starwharf.llm.arrays import struct_array
from starwharf.llm.documents import sanitize_text
from starwharf.llm.piece_lattice import load_lattice, load_vocabulary
from starwharf.llm.segments import broadcast_vocabulary
from starwharf.llm.tasks import SLICE_BYTES, batch_ranges, ship_library, make_text_udf
from starwharf.operators.joins import repartition_for_fanout
from starwharf.sources.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 4096
LARGE_DOC_BYTES = 1 << 15

# A chunk's text includes `lead` characters from the previous chunk and `trail` characters from the next.
_CHUNKS_SCHEMA = "array<struct<text: string, outline: string, lead: long, trail: long>>"


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    giant_bytes: int = LARGE_DOC_BYTES,
) -> DataFrame:
    """Encode every row and return (doc_id, ids, n_pieces, round_trip). Null and empty texts produce no ids.

    `round_trip` is true if decoding the ids reproduces the text. It is false when the model's normalization
    is lossy, as it is for the model's own space symbol, U+2581. Duplicate rows and rows that share an id
    are encoded independently. Only texts larger than `giant_bytes` are shuffled. Other columns are
    ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    model = broadcast_vocabulary(spark, model_path, DEFAULT_MODEL)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    is_large = octet_length("text") > giant_bytes
    encode_udf = make_text_udf(
        spark, partial(_encode_unchunked, model), "ids array<int>, round_trip boolean"
    )
    unchunked_df = (
        texts.filter(~is_large)
        .select("doc_id", encode_udf("text").alias("encoded"))
        .select("doc_id", "encoded.*")
    )
    encoded_df = unchunked_df.unionByName(
        _encode_in_chunks(texts.filter(is_large), model, chunk_chars)
    )
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "round_trip"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, text).

    A null list decodes to an empty string and control pieces are dropped. Null and out-of-vocabulary ids
    are treated as the unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    spark = encoded_df.sparkSession
    ship_library(spark)
    decoded = _decode_ids(broadcast_vocabulary(spark, model_path, DEFAULT_MODEL))
    return encoded_df.select(
        "doc_id", make_valid_utf8(decoded.cast("string")).alias("text")
    )


def viterbi_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the state after each matrix on the best path that starts in state 0."""
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        products = [
            (left[:, :, None] + right).max(axis=1)
            for left, right in zip(level[::2], level[1::2])
        ]
        levels.append(products + level[2 * len(products) :])
    states = [0, levels[-1][0][0].argmax()]
    for level in reversed(levels[:-1]):
        child_states = [0]
        for parent, (entry_state, exit_state) in enumerate(pairwise(states)):
            if 2 * parent + 1 < len(level):
                child_states.append(
                    (
                        level[2 * parent][entry_state]
                        + level[2 * parent + 1][:, exit_state]
                    ).argmax()
                )
            child_states.append(exit_state)
        states = child_states
    return states[1:]


def _encode_in_chunks(
    large_docs: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame:
    spark = large_docs.sparkSession
    split_udf = make_text_udf(
        spark, partial(_split_into_chunks, model, chunk_chars), _CHUNKS_SCHEMA
    )
    indexed_df = large_docs.withColumns(
        {"row": monotonically_increasing_id(), "digest": sha2("text", 256)}
    )
    chunks_df = indexed_df.select(
        "row", "doc_id", "digest", posexplode(split_udf("text")).alias("chunk", "cut")
    )
    # Materialize so the generated row ids are stable across downstream reads and task retries.
    chunks_df = materialize(
        chunks_df.select("row", "doc_id", "digest", "chunk", "cut.*")
    )

    @arrow_udf("matrix binary, overhangs array<long>")
    def transfer_udf(outlines: pa.Array, leads: pa.Array, trails: pa.Array) -> pa.Array:
        return _compute_transfer_matrices(model, outlines, leads, trails)

    outlines_df = repartition_for_fanout(
        chunks_df.select("row", "chunk", "outline", "lead", "trail"), "row", "chunk"
    )
    matrices_df = outlines_df.withColumn(
        "step", transfer_udf("outline", "lead", "trail")
    ).select("row", "chunk", "step.*")
    states_df = matrices_df.groupBy("row").applyInArrow(
        _scan, "row long, chunk int, skip long, overhang long"
    )

    tokenize_udf = make_text_udf(
        spark,
        lambda texts: load_lattice(model.value).tokenize(texts).by_text(),
        "array<int>",
    )
    aligned_text = expr(
        "substring(left(text, int(length(text) - trail + overhang)), int(lead + skip + 1))"
    )
    tokenized_df = chunks_df.join(states_df, ["row", "chunk"]).withColumn(
        "ids", tokenize_udf(aligned_text)
    )
    ordered_ids = flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"])
    encoded_df = tokenized_df.groupBy("row", "doc_id", "digest").agg(
        ordered_ids.alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        "ids",
        (sha2(_decode_ids(model), 256) == col("digest")).alias("round_trip"),
    )


def _decode_ids(model: Broadcast) -> Column:
    """Return an expression that decodes the `ids` column to bytes."""

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        batches = batch_ranges(
            id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
        )
        return pa.concat_arrays(
            [
                load_vocabulary(model.value).decode(id_lists[start:end])
                for start, end in batches
            ]
        )

    return decode_udf("ids")


def _encode_unchunked(model: Broadcast, texts: pa.Array) -> pa.StructArray:
    lattice = load_lattice(model.value)
    ids = lattice.tokenize(
        pa.array(lattice.vocabulary.normalize(texts), pa.large_string())
    ).by_text()
    return struct_array(
        ids=ids,
        round_trip=pc.equal(lattice.vocabulary.decode(ids), texts.cast(pa.binary())),
    )


def _split_into_chunks(model: Broadcast, chunk_chars: int, texts: pa.Array) -> pa.Array:
    """Split texts into chunks at least twice as long as the longest piece, so entry and exit states never overlap."""
    lattice = load_lattice(model.value)
    size = max(chunk_chars, 2 * lattice.longest)

    def build_chunk(doc: str, start: int, end: int) -> dict:
        lead = min(start, lattice.longest)
        trail = min(len(doc) - end, lattice.longest)
        text = doc[start - lead : end + trail]
        return {
            "text": text,
            "outline": lattice.outline(text, lead, len(text) - trail),
            "lead": lead,
            "trail": trail,
        }

    def split_document(doc: str) -> list[dict]:
        return [
            build_chunk(doc, *bounds)
            for bounds in pairwise(
                [0, *range(size, len(doc) - size + 1, size), len(doc)]
            )
        ]

    return pa.array(map(split_document, lattice.vocabulary.normalize(texts)))


def _compute_transfer_matrices(
    model: Broadcast, outlines: pa.Array, leads: pa.Array, trails: pa.Array
) -> pa.StructArray:
    rows = zip(outlines.to_pylist(), leads.to_pylist(), trails.to_pylist())
    chunks = [(text, lead, len(text) - trail) for text, lead, trail in rows]
    distinct_chunks = list(dict.fromkeys(chunks))
    results_by_chunk = dict(
        zip(
            distinct_chunks,
            load_lattice(model.value).transfer_matrices(distinct_chunks),
        )
    )
    matrices, overhangs = zip(*map(results_by_chunk.get, chunks))
    return struct_array(
        matrix=pa.array([matrix.tobytes() for matrix in matrices]),
        overhangs=pa.array(overhangs),
    )


def _scan(document: pa.Table) -> pa.Table:
    """Compute how far the best path's boundary pieces extend past each chunk's start (`skip`) and end (`overhang`)."""
    document = document.sort_by("chunk")
    overhangs = document["overhangs"].to_pylist()
    serialized = zip(document["matrix"].to_pylist(), overhangs)
    states = viterbi_states(
        [np.frombuffer(matrix).reshape(-1, len(exits)) for matrix, exits in serialized]
    )
    best_overhangs = [0, *(exits[state] for exits, state in zip(overhangs, states))]
    return pa.table(
        {
            "row": document["row"],
            "chunk": document["chunk"],
            "skip": best_overhangs[:-1],
            "overhang": best_overhangs[1:],
        }
    )
