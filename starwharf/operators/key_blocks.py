"""Prune rows before a shuffle using bitmaps and checksums over blocks of 64 consecutive integer keys.

The block table is much smaller than the data, so it is broadcast if it has at most `MAX_BLOCKS` blocks. Above
that limit, and for non-integer keys, all rows fall back to a regular join.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, count, expr, isnotnull, isnull
from pyspark.sql.types import IntegralType

from starwharf.functions.text import quoted
from starwharf.sources.scratch import materialize, materialize_and_measure

MAX_BLOCKS = 1_000_000
# Below this row count, shuffling a table is faster than computing its blocks.
FEW_ROWS = 100_000


class KeyBitmapFilter:
    """A bitmap of a column's values, used to filter other DataFrames on the column of the same name."""

    def __init__(self, rows: DataFrame, column: str):
        self._column = column
        self._keys = rows.select(quoted(column))
        self._blocks = None
        self._bit = expr(f"shiftleft(1L, int({quoted(column)} & 63))")
        if _is_integral(column, rows):
            blocks = rows.groupBy(_block(column).alias("_block")).agg(
                bit_or(self._bit).alias("_bits")
            )
            blocks, block_count = materialize_and_measure(blocks, count("*"))
            self._blocks = blocks if block_count <= MAX_BLOCKS else None

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the matching rows without a shuffle. Null keys never count as matches."""
        return self.matching(rows) if self._has_bits_for(rows) else rows

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the filter."""
        if not self._has_bits_for(rows):
            return rows.join(self._keys, self._column, "left_semi")
        is_set = (_block(self._column) == col("_block")) & (
            col("_bits").bitwiseAND(self._bit) != 0
        )
        return rows.join(broadcast(self._blocks), is_set, "left_semi")

    def _has_bits_for(self, rows: DataFrame) -> bool:
        return self._blocks is not None and _is_integral(self._column, rows)


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with a duplicate composite key. Nulls compare as equal.

    Rows are grouped by the first key column, and each sets a bit chosen by the hash of its full key. Duplicates
    set the same bit, so a group with as many set bits as rows has no duplicates.
    """
    first_key = quoted(keys[0])
    bit_mask = f"shiftleft(1L, hash({', '.join(map(quoted, keys))}) & 63)"
    groups = rows.groupBy(first_key).agg(
        expr(f"bit_count(bit_or({bit_mask})) < count(*) AS _in_doubt")
    )
    candidate_filter = KeyBitmapFilter(groups.filter("_in_doubt"), keys[0])
    return candidate_filter.narrow(rows.filter(isnotnull(first_key))).unionByName(
        rows.filter(isnull(first_key))
    )


class BlockDiff(NamedTuple):
    """The unchanged row count, rows with definitely new keys, and the incoming and stored rows left to compare."""

    unchanged: int
    new: DataFrame | None
    rows: DataFrame
    stored: DataFrame


def diff_by_key_blocks(rows: DataFrame, stored: DataFrame, column: str) -> BlockDiff:
    """Diff incoming and stored rows by blocks of `column` to reduce row-level comparisons.

    Both sides are fully scanned. A block is unchanged if its row count and 96-bit checksum match.
    `column` must not be null in `rows`.
    """
    if not _is_integral(column, rows, stored) or rows.dtypes != stored.dtypes:
        return BlockDiff(0, None, rows, stored)
    rows = materialize(rows, compression="zstd")
    checksums = _block_checksums(rows, column, "sent").join(
        _block_checksums(stored, column, "held"), "_block", "left"
    )
    blocks, changed_block_count, unchanged_row_count = materialize_and_measure(
        checksums.selectExpr("_block", "sent.size AS _size", "sent = held AS _agree"),
        expr("count_if(_agree IS NOT TRUE)"),
        expr("sum(IF(_agree, _size, 0))"),
    )
    if changed_block_count > MAX_BLOCKS:
        return BlockDiff(0, None, rows, stored)

    def filter_by_blocks(df: DataFrame, condition: str) -> DataFrame:
        return df.join(
            broadcast(blocks.filter(condition)),
            _block(column) == col("_block"),
            "left_semi",
        )

    mismatched_dfs = [filter_by_blocks(df, "NOT _agree") for df in (rows, stored)]
    return BlockDiff(
        unchanged_row_count or 0,
        filter_by_blocks(rows, "_agree IS NULL"),
        *mismatched_dfs,
    )


def _block_checksums(rows: DataFrame, column: str, alias: str) -> DataFrame:
    """Compute each block's row count and checksum. xxhash64 skips nulls, so null indicators are hashed too."""
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, rows.columns)
    )
    return rows.groupBy(_block(column).alias("_block")).agg(
        expr(
            f"""struct(count(*) AS size, bit_xor(xxhash64({hash_inputs})) AS bits,
                       sum(shiftright(xxhash64(1, {hash_inputs}), 32)) AS total) AS {alias}"""
        )
    )


def _block(column: str) -> Column:
    return expr(f"shiftright(bigint({quoted(column)}), 6)")


def _is_integral(column: str, *dfs: DataFrame) -> bool:
    return all(
        isinstance(df.select(quoted(column)).schema[0].dataType, IntegralType)
        for df in dfs
    )
