"""Exact frequent itemset mining for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so only narrow baskets are enumerated directly. Wide
baskets go through a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). With a minimum support of t, every
item can be excluded from its t - 1 widest baskets, and each frequent pair still occurs in a basket that
retains both items. A few very large baskets therefore generate no pairs at all. To make the counts exact,
the excluded occurrences are then looked up for the candidate pairs whose support can still reach t.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from starwharf.operators.joins import lookup_join, repartition_for_fanout, union_all
from starwharf.sources.scratch import materialize, materialize_and_measure

NARROW_BASKET = 256
_ITEM_SLOTS = 2**20


def frequent_pairs(
    members: DataFrame, min_baskets: int, narrow: int = NARROW_BASKET
) -> DataFrame:
    """Return (item_a, item_b, baskets), with item_a < item_b, for pairs in at least `min_baskets` baskets.

    `members` has non-null basket and item columns; duplicate rows count once. `narrow` is the approximate
    maximum number of items collected into one row. It has no effect on the result.
    """
    return _Baskets.of(members, [], min_baskets, narrow).frequent_pairs(min_baskets)


def frequent_itemsets(
    members: DataFrame,
    min_baskets: int,
    min_size: int,
    max_size: int,
    narrow: int = NARROW_BASKET,
) -> DataFrame:
    """Return (items, baskets) for sorted itemsets of two or more items in at least `min_baskets` baskets.

    A frequent itemset is a frequent pair within the baskets that contain its prefix (its preceding items). Each
    size therefore needs one more pair count, over only the occurrences that were frequent at the previous size.
    """
    itemset_dfs = []
    baskets = _Baskets.of(members, [], min_baskets, narrow)
    for size in range(2, max_size + 1):
        baskets = replace(baskets, narrow=materialize(baskets.narrow))
        pairs = materialize(baskets.frequent_pairs(min_baskets))
        if size >= min_size:
            itemset_dfs.append(
                pairs.select(array(baskets.pair).alias("items"), "baskets")
            )
        if size < max_size:
            prefix = [*baskets.prefix, f"prefix_{size}"]
            members = baskets.occurrences(pairs).withColumnsRenamed(
                {"item_a": prefix[-1], "item_b": "item"}
            )
            if baskets.wide:
                baskets = _Baskets.of(materialize(members), prefix, min_baskets, narrow)
            else:
                baskets = _Baskets(prefix, _collect_basket_items(members, prefix))
    return union_all(itemset_dfs)


def _collect_basket_items(members: DataFrame, prefix: Sequence[str]) -> DataFrame:
    items = sort_array(collect_set("item")).alias("items")
    return members.groupBy(*prefix, "basket").agg(items).filter("size(items) > 1")


class _WideBaskets:
    """Distinct memberships (prefix, basket, item, size) of wide baskets, flagged if the prefix filter excludes them."""

    def __init__(
        self,
        members: DataFrame,
        prefix: Sequence[str],
        min_baskets: int,
        chunk_size: int,
    ):
        self.prefix = prefix
        self.basket = [*prefix, "basket"]
        self.chunk_size = chunk_size
        membership_keys = [*self.basket, "item"]
        widest_first = Window.partitionBy(*prefix, "item").orderBy(
            desc("size"), "basket"
        )
        ranked = members.select(
            *membership_keys, row_number().over(widest_first).alias("rank")
        )
        flagged = members.join(
            ranked.filter(col("rank") < min_baskets), membership_keys, "left"
        )
        self.members = materialize(flagged.withColumn("sits_out", isnotnull("rank")))

    def attended_pairs(self) -> DataFrame:
        """Generate the pairs of each basket's retained items, partitioned into tiles of two chunks each."""
        chunks = (
            self.members.filter("NOT sits_out")
            .withColumn("n", ceil(col("size") / self.chunk_size))
            .groupBy(*self.basket, "n", pmod(xxhash64("item"), "n").alias("chunk"))
            .agg(collect_list("item").alias("items"))
        )
        left = chunks.selectExpr(
            *self.basket,
            "chunk AS x",
            "explode(sequence(0, chunk)) AS y",
            "items AS xs",
        )
        right = chunks.selectExpr(
            *self.basket, "explode(sequence(chunk, n - 1)) AS x", "chunk AS y", "items"
        )
        tile_keys = [*self.basket, "x", "y"]
        return (
            repartition_for_fanout(left, *tile_keys)
            .join(right, tile_keys)
            .withColumn("one", explode("xs"))
            .withColumn("other", explode("items"))
            .filter("x <> y OR one < other")
            .selectExpr(
                *self.basket,
                "least(one, other) AS item_a",
                "greatest(one, other) AS item_b",
            )
        )

    def within_reach(self, counts: DataFrame, min_baskets: int) -> DataFrame:
        """Prune candidate pairs that cannot reach `min_baskets` even if they share all their wide baskets.

        Items are hashed into a fixed number of slots so that their wide-basket counts can always be broadcast.
        Each slot stores the maximum count of its items, so a hash collision can only retain extra candidates.
        """

        def hash_to_slot(item_col: str) -> Column:
            return pmod(xxhash64(*self.prefix, item_col), _ITEM_SLOTS)

        item_counts = self.members.groupBy(*self.prefix, "item").count()
        slots = materialize(
            item_counts.groupBy(hash_to_slot("item").alias("slot")).agg(
                F.max("count").alias("most")
            )
        )
        with_bounds = counts
        for side in "ab":
            slot_maxima = broadcast(slots.toDF(f"slot_{side}", f"most_{side}"))
            with_bounds = with_bounds.join(
                slot_maxima, hash_to_slot(f"item_{side}") == col(f"slot_{side}"), "left"
            )
        max_support = expr("baskets + least(coalesce(most_a, 0), coalesce(most_b, 0))")
        return with_bounds.filter(max_support >= min_baskets).select(counts.columns)

    def sat_out(self, pairs: DataFrame) -> DataFrame:
        """Return the occurrences of `pairs` that the prefix filter excluded, using a few lookups per pair."""

        def find_excluded(
            excluded_col: str, other_col: str, other_members: DataFrame
        ) -> DataFrame:
            excluded_items = self.members.filter("sits_out").selectExpr(
                *self.basket, f"item AS {excluded_col}"
            )
            other_items = other_members.selectExpr(*self.basket, f"item AS {other_col}")
            candidates = pairs.drop("baskets").join(
                excluded_items, [*self.prefix, excluded_col]
            )
            return candidates.join(other_items, [*self.basket, other_col], "left_semi")

        only_b_excluded = find_excluded(
            "item_b", "item_a", self.members.filter("NOT sits_out")
        )
        return find_excluded("item_a", "item_b", self.members).unionByName(
            only_b_excluded
        )


@dataclass(frozen=True)
class _Baskets:
    """Baskets per itemset prefix, split into narrow baskets (one sorted item array per row) and any wide ones."""

    prefix: Sequence[str]
    narrow: DataFrame
    wide: _WideBaskets | None = None

    @classmethod
    def of(
        cls, members: DataFrame, prefix: Sequence[str], min_baskets: int, narrow: int
    ) -> "_Baskets":
        keys = [*prefix, "basket"]
        sizes = members.groupBy(keys).agg(count("*").alias("size"))
        wide_sizes, wide_count = materialize_and_measure(
            sizes.filter(col("size") > narrow), count("*")
        )
        if not wide_count:
            return cls(prefix, _collect_basket_items(members, prefix))
        wide = _WideBaskets(
            lookup_join(members, wide_sizes, keys, "inner").distinct(),
            prefix,
            min_baskets,
            narrow,
        )
        return cls(
            prefix,
            _collect_basket_items(
                lookup_join(members, wide_sizes, keys, "left_anti"), prefix
            ),
            wide,
        )

    @property
    def pair(self) -> list[str]:
        return [*self.prefix, "item_a", "item_b"]

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        counts = self._listed().groupBy(self.pair).agg(count("*").alias("baskets"))
        if self.wide:
            counts = materialize(self.wide.within_reach(counts, min_baskets))
            excluded_counts = materialize(
                self.wide.sat_out(counts)
                .groupBy(self.pair)
                .agg(count("*").alias("more"))
            )
            counts = counts.join(excluded_counts, self.pair, "left")
            counts = counts.selectExpr(
                *self.pair, "baskets + coalesce(more, 0) AS baskets"
            )
        return counts.filter(col("baskets") >= min_baskets)

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return one row for each of the given pairs and each basket that contains it."""
        enumerated = self._listed().join(pairs, self.pair, "left_semi")
        return (
            enumerated.unionByName(self.wide.sat_out(pairs))
            if self.wide
            else enumerated
        )

    def _listed(self) -> DataFrame:
        pairs = self.narrow.selectExpr(
            "*", "posexplode(items) AS (place, item_a)"
        ).selectExpr(
            *self.prefix,
            "basket",
            "item_a",
            "explode(slice(items, place + 2, size(items))) AS item_b",
        )
        return pairs.unionByName(self.wide.attended_pairs()) if self.wide else pairs
