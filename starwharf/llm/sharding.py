"""Partition documents into shards of nearly equal byte size, using a fixed number of virtual slots.

A row's slot depends only on the row and never changes. A small persisted map assigns each slot to a shard,
and rebalancing updates that map, so most rows keep their shard when the data or the shard count changes.
Rows are stored by slot and read through the map, so changing the shard count rewrites no data.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    length,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from starwharf.llm.documents import temp_column_name
from starwharf.sources.files import CommitLog, SharedPath

RECORD_OVERHEAD = 16
_UNASSIGNED = -1
# Published after the data files, so it also serves as the directory's commit marker.
_SCHEMA_FILE = "_schema.json"


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus a fixed per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. `keys` are the hashed columns; the other lists are indexed by slot."""

    version: int
    keys: list[str]
    shards: list[int]
    slot_bytes: list[int]

    def slot(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(len(self.shards))).cast("int")

    def shard(self, slot: Column | None = None) -> Column:
        """Look up the shard for `slot` (default: the row's slot). The map is passed as one literal, not one per slot."""
        return from_json(lit(str(self.shards)), "array<int>")[
            self.slot() if slot is None else slot
        ]


def rebalance(
    shards: Sequence[int], slot_bytes: Sequence[int], n_shards: int
) -> list[int]:
    """Reassign slots so that no shard exceeds the mean load by more than one slot.

    Each shard keeps the slots that fit within the mean load, largest first. The remaining slots, including
    those of removed shards, are assigned to the least-loaded shard, again largest first.
    """
    mean_load = sum(slot_bytes) / n_shards
    assignment = list(shards)
    loads, unassigned_slots = [0] * n_shards, []
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
        if (
            0 <= shards[slot] < n_shards
            and loads[shards[slot]] + slot_bytes[slot] <= mean_load
        ):
            loads[shards[slot]] += slot_bytes[slot]
        elif slot_bytes[slot]:
            unassigned_slots.append(slot)
        else:
            assignment[slot] = slot % n_shards
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, assignment[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], assignment[slot]))
    return assignment


class ShardedCorpus:
    """A directory with versioned slot maps in `maps/` and the data from each `write` in `version=<v>/shard=<n>/`.

    `keys` and `n_slots` are fixed by the first version. With the default keys, duplicate texts are distributed
    like any other rows; `keys=["text"]` co-locates them, which causes skew if there are many.
    A large slot stays in one shard, but is written and read by many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("doc_id", "text"),
        n_slots: int = 8192,
    ):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self._maps = CommitLog(self.folder / "maps")
        self._blank = SlotMap(0, list(keys), [_UNASSIGNED] * n_slots, [0] * n_slots)

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load the slot map for `version` (default: the latest). In version 0, all slots are unassigned."""
        version = self._maps.last_number() if version is None else version
        return SlotMap(**self._maps.read(version)) if version else self._blank

    def plan(self, docs: DataFrame, n_shards: int) -> SlotMap:
        """Compute slot sizes and commit the next version of the map, without moving any rows."""
        current_map = self.slot_map()
        bytes_by_slot = dict(
            docs.groupBy(current_map.slot()).agg(F.sum(record_size())).collect()
        )
        return self._next_map(
            [bytes_by_slot.get(slot, 0) for slot in range(len(current_map.shards))],
            n_shards,
        )

    def reshard(self, n_shards: int) -> SlotMap:
        """Commit a map for a new shard count using the recorded slot sizes. No rows are read or written."""
        return self._next_map(self.slot_map().slot_bytes, n_shards)

    def write(self, docs: DataFrame, n_shards: int) -> DataFrame:
        """Commit the next slot map, write all rows partitioned by shard, and `read` them back.

        Nulls hash like any other value and duplicate rows get adjacent positions. Other columns are kept unless
        their names collide with those `read` adds. Shards and the input may be empty. A text is never split.
        """
        slot_map = self.plan(docs, n_shards)
        slotted_df = docs.drop("position", "shard").withColumn(
            "virtual_slot", slot_map.slot()
        )
        sharded_df = slotted_df.withColumn("shard", slot_map.shard(col("virtual_slot")))
        sort_keys = "shard", "virtual_slot", "doc_id", xxhash64("text")
        # Use the input partition id as a tiebreaker, so even duplicates of one row can span range partitions.
        sorted_df = sharded_df.repartitionByRange(
            *sort_keys, spark_partition_id()
        ).sortWithinPartitions(*sort_keys)
        data_dir = self._rows_of(slot_map.version)
        sorted_df.write.partitionBy("shard").parquet(data_dir.path)
        (data_dir / _SCHEMA_FILE).publish(sharded_df.schema.json().encode())
        return self.read(slot_map.version)

    def read(self, version: int | None = None, shard: int | None = None) -> DataFrame:
        """Read the latest data as of `version` with `virtual_slot`, plus `shard` and `position` from that version's map.

        Positions are contiguous from 0 in each shard, ordered by slot, doc_id and text hash. If `shard` is given,
        only the partitions and row groups containing its slots are read. Failed writes are skipped.
        """
        slot_map = self.slot_map(version)
        stored_df, write_time_map = self._stored(slot_map.version)
        if shard is not None:
            slots = [
                slot for slot, owner in enumerate(slot_map.shards) if owner == shard
            ]
            partitions = sorted({write_time_map.shards[slot] for slot in slots})
            stored_df = stored_df.filter(
                col("shard").isin(partitions) & col("virtual_slot").isin(slots)
            )
        return _with_shard_positions(stored_df, slot_map.shard(col("virtual_slot")))

    def _rows_of(self, version: int) -> SharedPath:
        return self.folder / f"version={version}"

    def _stored(self, max_version: int) -> tuple[DataFrame, SlotMap]:
        """Return the latest committed data up to `max_version` and the slot map it was written with."""
        for version in range(max_version, 0, -1):
            data_dir = self._rows_of(version)
            if (data_dir / _SCHEMA_FILE).exists():
                schema = StructType.fromJson(
                    json.loads((data_dir / _SCHEMA_FILE).read_text())
                )
                return self.spark.read.schema(schema).parquet(
                    data_dir.path
                ), self.slot_map(version)
        raise FileNotFoundError(
            f"{self.folder.path} has no rows up to version {max_version}"
        )

    def _next_map(self, slot_bytes: list[int], n_shards: int) -> SlotMap:
        current_map = self.slot_map()
        if not 0 < n_shards <= len(current_map.shards):
            raise ValueError(
                f"the number of shards must be between 1 and the {len(current_map.shards)} slots"
            )
        new_map = SlotMap(
            current_map.version + 1,
            current_map.keys,
            rebalance(current_map.shards, slot_bytes, n_shards),
            slot_bytes,
        )
        self._maps.write(new_map.version, asdict(new_map))
        return new_map


def _with_shard_positions(stored_df: DataFrame, shard: Column) -> DataFrame:
    """Add `shard` and `position` columns, using each row's index within its file to avoid shuffling the rows.

    A run is the rows of one slot in one file. There are fewer runs than slots plus files, and the file count
    depends on the number of write tasks, so the broadcast size does not grow with the row count.
    """
    metadata = stored_df.metadataColumn("_metadata")
    run_col = temp_column_name()
    offset_col = temp_column_name()
    index_col = temp_column_name()
    # File names start with the task number, which is only padded to five digits, so sort by name length first.
    file_name = metadata["file_name"]
    run_key = struct(
        "virtual_slot", length(file_name).alias("length"), file_name.alias("file")
    )
    indexed_df = stored_df.withColumns(
        {"shard": shard, run_col: run_key, index_col: metadata["row_index"]}
    )
    runs_df = indexed_df.groupBy("shard", run_col).agg(
        count("*").alias("rows"), F.min(index_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(run_col)
    ) - col("rows")
    offsets_df = runs_df.select(
        run_col, (preceding_rows - col("first")).alias(offset_col)
    )
    positioned_df = indexed_df.join(broadcast(offsets_df), run_col).withColumn(
        "position", col(offset_col) + col(index_col)
    )
    return positioned_df.drop(run_col, offset_col, index_col)
