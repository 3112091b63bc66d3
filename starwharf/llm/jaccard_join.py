"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct n-grams of
`width` words, or a single shingle of all its words if it is shorter. Two sets match, forming an edge, when their
intersection is at least `percent` percent of their union. A document with no words matches nothing.

1. Identical sets are deduplicated into one node, so exact duplicates add no further work.
2. Nodes are indexed by their prefix `signatures`. The node with the lowest rarity for a signature is its hub,
   and all nodes with the same hub form a candidate block, or cell. Every edge falls within some cell.
3. Each node is verified against its hubs, which already connects most near-duplicates.
4. The remaining pairs that could merge components are verified in tiles of bounded size. Candidate pairs are
   never materialized as rows.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starwharf.functions.text import quoted
from starwharf.llm.arrays import group_indices, unpack_lists
from starwharf.llm.documents import row_key, temp_column_name
from starwharf.llm.shingles import shingle_sets
from starwharf.llm.tasks import freeing_shuffles
from starwharf.operators.graph import connected_components
from starwharf.operators.joins import lookup_join
from starwharf.sources.scratch import materialize

SHINGLE_WIDTH = 5
THRESHOLD_PERCENT = 80
# Shingle budget for one side of a tile. Each set adds a fixed overhead, which also bounds the number of sets.
TILE_SHINGLES = 1 << 18
_SET_OVERHEAD = 256
_STRIP_SIZE = 2048


class JaccardJoin:
    """A Jaccard similarity self-join. The constructor builds an index that all methods reuse.

    Rows are matched on their text, so rows with the same id may belong to different components.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WIDTH,
        percent: int = THRESHOLD_PERCENT,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles have at least one word, and the similarity is from 1 to 100 per cent"
            )
        self.docs = docs
        self.percent = percent
        self.tile_shingles = tile_shingles
        with freeing_shuffles(docs.sparkSession):
            self._rows = materialize(shingle_sets(docs, width, percent))
            self._nodes = materialize(self._distinct_sets())
            self._cells = materialize(self._verify_against_hubs(self._hubs()))

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id) per row, identifying each component by its smallest id.

        Rows with null ids still connect other rows. `component_id` is null only if all ids in the component are.
        """
        return _expand_duplicates(self._with_components(), "component_id")

    def one_per_component(self) -> DataFrame:
        """Deduplicate to the row with the smallest id in each component, preserving all columns.

        Null ids sort last, and ties are broken by the text hash and then the row hash. Rows with no words
        are kept, apart from exact duplicates.
        """
        sort_key = struct(isnull("key.doc_id"), "key")
        group_key = struct(
            "component", when(isnull("component"), col("key")).alias("alone")
        )
        key_col = temp_column_name()
        row_number_col = temp_column_name()
        selected_keys = (
            self._with_components()
            .groupBy(group_key)
            .agg(min_by("key", sort_key).alias(key_col))
        )
        selected_keys = materialize(selected_keys.select(key_col))
        row_hash = xxhash64(
            struct(*map(quoted, self.docs.drop("text").columns)).cast("string")
        )
        # Cast to the exact stored type, including nullability, so the window and the join share one shuffle.
        keyed = self.docs.withColumn(
            key_col, row_key().cast(selected_keys.schema[key_col].dataType)
        )
        ranked = keyed.withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(row_hash)),
        )
        return (
            ranked.where(col(row_number_col) == 1)
            .join(selected_keys, key_col)
            .drop(key_col, row_number_col)
        )

    def membership(self) -> DataFrame:
        """Return (doc_id, n_shingles, representative) per row, using the smallest id with the same non-empty set."""
        rows = lookup_join(
            self._rows.drop("shared", "signatures"),
            self._nodes.select("digest", "first_id"),
            ["digest"],
        )
        return _expand_duplicates(
            rows.withColumn("representative", coalesce("first_id", "key.doc_id")),
            "representative",
        )

    def pairs(self) -> DataFrame:
        """Return (doc_a, doc_b, similarity) for each matching pair of representatives, smaller id first.

        Unlike `components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        self_labelled = self._cells.selectExpr("hub", "node", "size", "node AS label")
        edges = self._hub_links().unionByName(
            self._verify_in_tiles(self_labelled, spanning=False)
        )
        edges = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct()
        for side in "ab":
            edges = lookup_join(
                edges,
                self._nodes.selectExpr(f"node AS {side}", f"first_id AS id_{side}"),
                [side],
                "inner",
            )
        ids = array_sort(array("id_a", "id_b"))
        return edges.select(ids[0].alias("doc_a"), ids[1].alias("doc_b"), "similarity")

    def _distinct_sets(self) -> DataFrame:
        """Return the distinct sets that may have a match, with a `node` id and their smallest doc id as `first_id`."""
        set_columns = [
            any_value(name).alias(name)
            for name in ("size", "rarity", "shared", "signatures")
        ]
        by_digest = self._rows.where("rarity IS NOT NULL").groupBy("digest")
        sets = by_digest.agg(F.min("key.doc_id").alias("first_id"), *set_columns)
        return sets.withColumn("node", monotonically_increasing_id())

    def _hubs(self) -> DataFrame:
        """Return distinct (hub, node) pairs mapping each node to the hubs of its signatures, excluding self-pairs."""
        index = self._nodes.select(
            "node", "rarity", explode("signatures").alias("signature")
        )
        hubs = index.groupBy("signature").agg(
            min_by("node", struct("rarity", "node")).alias("hub"),
            count("*").alias("nodes"),
        )
        members = lookup_join(
            index.drop("rarity"), hubs.where("nodes > 1"), ["signature"], "inner"
        )
        return members.where("hub <> node").select("hub", "node").distinct()

    def _verify_against_hubs(self, cells: DataFrame) -> DataFrame:
        """Add each node's size and its `similarity` to the hub, which is null below the threshold."""
        hubs = self._nodes.selectExpr(
            "node AS hub", "size AS hub_size", "shared AS hub_shared", "rarity"
        )
        joined = lookup_join(
            cells, self._nodes.select("node", "size", "shared"), ["node"], "inner"
        ).join(hubs, "hub")
        with_intersection = joined.withColumn(
            "common", size(array_intersect("shared", "hub_shared")).cast("long")
        )
        intersection = col("common")
        union = expr("size + hub_size - common")
        similarity = when(
            100 * intersection >= self.percent * union, intersection / union
        )
        return with_intersection.select(
            "hub", "node", "size", "rarity", similarity.alias("similarity")
        )

    def _hub_links(self) -> DataFrame:
        return self._cells.where("similarity IS NOT NULL").selectExpr(
            "hub AS a", "node AS b", "similarity"
        )

    def _with_components(self) -> DataFrame:
        """Return the rows with `component_id` and an internal `component` number, null for rows without a node."""
        hub_matches = self._cells.where("similarity IS NOT NULL")
        labels = hub_matches.groupBy("node").agg(
            min_by("hub", struct("rarity", "hub")).alias("label")
        )
        labelled = lookup_join(self._cells, labels, ["node"]).selectExpr(
            "hub", "node", "size", "nvl(label, node) AS label"
        )
        edges = self._hub_links().unionByName(
            self._verify_in_tiles(materialize(labelled), spanning=True)
        )
        nodes = self._nodes.select("node", "digest", "first_id").join(
            connected_components(edges), "node", "left"
        )
        nodes = materialize(
            nodes.selectExpr("digest", "first_id", "nvl(component, node) AS component")
        )
        min_ids = nodes.groupBy("component").agg(F.min("first_id").alias("smallest"))
        rows = self._rows.select("key", "copies", "size", "digest")
        rows = lookup_join(rows, lookup_join(nodes, min_ids, ["component"]), ["digest"])
        return rows.withColumn("component_id", coalesce("smallest", "key.doc_id"))

    def _verify_in_tiles(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Return edges (a, b, similarity) between different labels within each cell of (hub, node, size, label).

        Nodes with the same label are already connected, so a cell's tile rows exclude the nodes of its
        highest-weight label, while its tile columns include all nodes.
        """
        label_weights = members.groupBy("hub", "label").agg(
            F.sum(col("size") + _SET_OVERHEAD).alias("weight")
        )
        grids = label_weights.groupBy("hub").agg(
            max_by("label", struct("weight", "label")).alias("heaviest"),
            ceil((F.sum("weight") - F.max("weight")) / self.tile_shingles).alias(
                "n_rows"
            ),
            ceil(F.sum("weight") / self.tile_shingles).alias("n_columns"),
        )
        column_tiles_sql = "transform(sequence(0, n_rows - 1), i -> (i AS i, own_column AS j, false AS is_row))"
        row_tiles_sql = "transform(sequence(0, n_columns - 1), j -> (own_row AS i, j AS j, true AS is_row))"
        tiles = expr(
            f"concat({column_tiles_sql}, IF(label = heaviest, array(), {row_tiles_sql}))"
        )
        bucket_exprs = (
            "pmod(xxhash64(node), n_rows) AS own_row",
            "pmod(xxhash64(node), n_columns) AS own_column",
        )
        candidates = lookup_join(
            members, grids.where("n_rows > 0"), ["hub"], "inner"
        ).selectExpr("*", *bucket_exprs)
        candidates = candidates.join(self._nodes.select("node", "shared"), "node")
        tile_members = candidates.select(
            "hub", "node", "size", "label", "shared", inline(tiles)
        )
        percent = self.percent
        schema = "a long, b long, similarity double"
        return tile_members.groupBy("hub", "i", "j").applyInArrow(
            lambda tile: _verify_tile(percent, spanning, tile), schema
        )


def _expand_duplicates(rows: DataFrame, column: str) -> DataFrame:
    exploded = rows.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.select("key.doc_id", col("size").alias("n_shingles"), column)


def _verify_tile(percent: int, spanning: bool, tile: pa.Table) -> pa.Table:
    is_row = tile["is_row"].to_numpy()
    rows = tile.filter(is_row)
    columns = tile.filter(~is_row)
    intersection = _intersection_sizes(
        rows["shared"].combine_chunks(), columns["shared"].combine_chunks()
    )
    union = (
        np.add.outer(rows["size"].to_numpy(), columns["size"].to_numpy()) - intersection
    )
    row_labels = rows["label"].to_numpy()
    column_labels = columns["label"].to_numpy()
    i, j = np.nonzero(
        (100 * intersection >= percent * union)
        & np.not_equal.outer(row_labels, column_labels)
    )
    if spanning:
        edge_indices = _spanning_forest(row_labels[i], column_labels[j])
        i, j = i[edge_indices], j[edge_indices]
    return pa.table(
        {
            "a": rows["node"].take(i),
            "b": columns["node"].take(j),
            "similarity": intersection[i, j] / union[i, j],
        }
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets by multiplying indicator matrices."""
    tokens, offsets = unpack_lists(pa.concat_arrays([left, right]))
    codes, uniques = pd.factorize(tokens)
    left_counts, right_counts = (
        np.bincount(side, minlength=len(uniques))
        for side in np.split(codes, [offsets[len(left)]])
    )
    in_both = (left_counts > 0) & (right_counts > 0)
    token_mask = in_both[codes]
    row_indices = group_indices(np.diff(offsets))[token_mask]
    column_indices = (np.cumsum(in_both) - 1)[codes[token_mask]]
    sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = np.count_nonzero(in_both)
    for start in range(0, n_columns, _STRIP_SIZE):
        in_strip = (start <= column_indices) & (column_indices < start + _STRIP_SIZE)
        strip = np.zeros(
            (len(offsets) - 1, min(_STRIP_SIZE, n_columns - start)), np.float32
        )
        strip[row_indices[in_strip], column_indices[in_strip] - start] = 1
        sizes += (strip[: len(left)] @ strip[len(left) :].T).astype(np.int64)
    return sizes


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[int]:
    """Return the indices of the (`src`, `dst`) edges that form a spanning forest, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    edge_indices = []
    for index, (u, v) in enumerate(zip(src.tolist(), dst.tolist())):
        u, v = find_root(u), find_root(v)
        if u != v:
            parents[v] = u
            edge_indices.append(index)
    return edge_indices
