"""Copy-on-write Parquet tables with atomic commits.

Spark cannot update Parquet in place, and overwriting a directory exposes a partially written table.
Instead, each change writes new files alongside the existing ones and then commits a small manifest that
lists the table's current files. A job that fails before the commit leaves the table unchanged.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, struct, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starwharf.functions.text import quoted
from starwharf.operators import key_blocks
from starwharf.operators.joins import lookup_join
from starwharf.operators.key_ranges import key_range_filter
from starwharf.operators.upsert import (
    OUTCOME_COLUMN,
    UpsertMatches,
    UpsertOutcome,
    apply_updates,
    find_matches,
    find_inserts,
)
from starwharf.session import create_small_df
from starwharf.sources.files import CommitLog, OwnFolder, SharedPath

# A monotonically increasing offset in a table's input, or the name of a batch that may arrive in any order.
BatchId = int | list[int] | str

_WRITE_ID_COL = "write_id"
_CHANGED_IN_VERSION_COL = "changed_in_version"
_FILE_COL = "_file"
_METADATA_FIELDS = [
    StructField(OUTCOME_COLUMN, StringType()),
    StructField(_CHANGED_IN_VERSION_COL, LongType()),
    StructField(_WRITE_ID_COL, StringType()),
]

# Directories written by this process, keyed by table data path. Only these are ever deleted.
_owned_write_folders: dict[str, list[OwnFolder]] = defaultdict(list)


@dataclass(frozen=True)
class _Version:
    """The manifest of a table version. Each file path starts with the directory of the write that created it."""

    number: int = 0
    schema: str | None = None
    files: list[str] = field(default_factory=list)
    files_written: dict[str, int] = field(default_factory=dict)
    rows: int | None = None
    last_write: str | None = None
    last_batch: BatchId | None = None
    batch_names: list[str] = field(default_factory=list)

    def includes(self, batch: BatchId | None) -> bool:
        if isinstance(batch, str):
            return batch in self.batch_names
        return (
            batch is not None
            and self.last_batch is not None
            and batch <= self.last_batch
        )

    def only(self, predicate: Callable[[str], bool]) -> "_Version":
        return replace(self, files=list(filter(predicate, self.files)))

    def named(self, file_names: Iterable[str]) -> "_Version":
        names = set(file_names)
        return self.only(lambda file: file.rpartition("/")[2] in names)

    def paths(self) -> list[str]:
        """Return the paths to scan. Fully included writes use their directory, which is much faster to list."""
        file_counts = Counter(map(_get_write_id, self.files))
        complete_writes = {
            write_id
            for write_id, count in file_counts.items()
            if count == self.files_written[write_id]
        }
        return sorted(complete_writes) + [
            file for file in self.files if _get_write_id(file) not in complete_writes
        ]


class _PendingWrite(NamedTuple):
    """Uncommitted data files with their total and inserted row counts."""

    files: Sequence[str] = ()
    rows: int = 0
    inserted: int | None = 0


class StoredTable:
    """A versioned Parquet table that supports one writer at a time and any number of readers.

    Writes are range-partitioned by `order_by`, so a batch of adjacent keys touches few files.
    Pass `in_key_order` to skip the shuffle for input that is already range-partitioned and sorted that way.
    `check` validates all incoming rows and may reject them; input with a missing column is always rejected.

    Methods that add data take an optional `batch` ID, which is committed together with the change.
    They are no-ops for a batch name or offset that has already been processed, so a restarted job
    applies each batch exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        order_by: Sequence[str] = (),
        check: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.order_by = order_by
        self._check = check
        self._data = SharedPath(spark, path) / "data"
        self._versions = CommitLog(SharedPath(spark, path) / "versions")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._scan(self._current())

    def read_near(self, keys_df: DataFrame, column: str) -> DataFrame:
        """Read a superset of the rows whose `column` occurs in `keys_df`, pruning key ranges that cannot match."""
        return (
            self.read()
            if self.is_blank()
            else self.read().filter(key_range_filter(keys_df, column))
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit. After an `append`, these are the appended rows."""
        version = self._current()
        return self._scan(
            version.only(lambda file: _get_write_id(file) == version.last_write)
        )

    def read_changed_since(self, version_number: int) -> DataFrame:
        """Read the rows inserted or updated after `version_number`, excluding those an upsert copied unchanged."""
        previous_files = set(
            self._versions.read(version_number)["files"] if version_number else ()
        )
        candidates_df = self._scan(
            self._current().only(lambda file: file not in previous_files),
            _CHANGED_IN_VERSION_COL,
        )
        return candidates_df.filter(
            f"({_CHANGED_IN_VERSION_COL} <= {version_number}) IS NOT TRUE"
        ).drop(_CHANGED_IN_VERSION_COL)

    def read_with_outcome(self) -> DataFrame:
        """Read the current rows with the latest upsert's `UpsertOutcome`. Rows in untouched files are `KEPT`."""
        version = self._current()
        is_from_last_write = concat(lit(f"{_WRITE_ID_COL}="), _WRITE_ID_COL) == lit(
            version.last_write
        )
        outcome = coalesce(
            when(is_from_last_write, col(OUTCOME_COLUMN)), lit(UpsertOutcome.KEPT)
        )
        return self._scan(version, outcome.alias(OUTCOME_COLUMN))

    def current_files(self) -> list[str]:
        """Return the paths of the plain Parquet files in the current version."""
        return [(self._data / file).path for file in self._current().files]

    def version_number(self) -> int:
        return self._versions.last_number()

    def is_blank(self) -> bool:
        """Return whether the table has no data files and is therefore empty."""
        return not self._current().files

    def is_small(self) -> bool:
        """Return whether the row count is known and low enough that a full shuffle has negligible cost."""
        row_count = self._current().rows
        return row_count is not None and row_count < key_blocks.FEW_ROWS

    def count(self) -> int:
        """Return the row count from commit metadata, falling back to a scan after a partial `rewrite`."""
        version = self._current()
        return (
            self._scan(version).count()
            if version.files and version.rows is None
            else version.rows or 0
        )

    def last_batch(self) -> BatchId | None:
        return self._current().last_batch

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        version = self._current()
        if version.number == 0:
            self._publish(version)

    def start_with(self, df: DataFrame, in_key_order: bool = False) -> None:
        """Initialize an empty table from `df` using `adopt`. Does nothing if the table already has data."""
        if self.is_blank():
            self.adopt(df, in_key_order)

    def adopt(self, df: DataFrame, in_key_order: bool = False) -> None:
        """Overwrite the table with an as-is copy of data loaded elsewhere, bypassing `check`."""
        version = self._current()
        self._publish(
            version, self._write_new(version, df, in_key_order), version.files
        )

    def replace(self, df: DataFrame) -> None:
        """Validate `df` and overwrite the entire table with it."""
        self.adopt(self._check(df))

    def append(
        self, df: DataFrame, batch: BatchId | None = None, in_key_order: bool = False
    ) -> None:
        version = self._current()
        if not version.includes(batch):
            self._publish(
                version,
                self._write_new(version, self._check(df), in_key_order),
                batch=batch,
            )

    def rewrite(
        self,
        keys_or_filter: DataFrame | Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
        in_key_order: bool = False,
    ) -> None:
        """Rewrite the files that contain a matching row by applying `transform` to their rows.

        `keys_or_filter` is a DataFrame of key values or a function that filters the stored rows. `transform`
        also receives the non-matching rows of those files and must preserve them.
        """
        version = self._current()
        if not version.includes(batch):
            affected = self._files_holding(version, keys_or_filter)
            pending_write = self._write_new(
                version, self._check(transform(self._scan(affected))), in_key_order
            )
            self._publish(
                version, pending_write._replace(inserted=None), affected.files, batch
            )

    def upsert(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        insert_only: Sequence[str] = (),
        batch: BatchId | None = None,
        key_range: Column | None = None,
    ) -> UpsertMatches:
        """Update rows that match on `keys` and insert the rest, rewriting only files with changed values.

        Raises `AmbiguousMatchError`, before writing any table files, if multiple source rows match one target
        row. `source_df` is scanned several times, so it should be materialized rather than an expensive query.
        Pass a precomputed `key_range_filter` for its first key as `key_range` to save one scan.
        """
        version = self._current()
        source_df = self._typed(self._check(source_df))
        matches = UpsertMatches(source_df.select(*keys).limit(0))
        if version.includes(batch):
            return matches
        update_columns = [
            name for name in self.schema.names if name not in (*keys, *insert_only)
        ]
        if version.files:
            in_key_range = (
                key_range_filter(source_df, keys[0]) if key_range is None else key_range
            )
            target_df = self._scan_by_file(version).filter(in_key_range)
            candidates_df = source_df
            if not self.is_small():
                target_df = key_blocks.KeyBitmapFilter(source_df, keys[0]).narrow(
                    target_df
                )
                candidates_df = key_blocks.KeyBitmapFilter(target_df, keys[0]).narrow(
                    source_df
                )
            matches = find_matches(
                target_df, candidates_df, keys, update_columns, _FILE_COL
            )
        affected = version.named(matches.changed_parts)
        output_df = find_inserts(source_df, matches).withColumn(
            _CHANGED_IN_VERSION_COL, lit(version.number + 1).cast("bigint")
        )
        if affected.files:
            merged_df = apply_updates(
                self._scan(affected, _CHANGED_IN_VERSION_COL),
                source_df,
                keys,
                update_columns,
            )
            changed_in_version = expr(
                f"IF({OUTCOME_COLUMN} = '{UpsertOutcome.CHANGED}', {version.number + 1}, {_CHANGED_IN_VERSION_COL})"
            )
            output_df = merged_df.withColumn(
                _CHANGED_IN_VERSION_COL, changed_in_version
            ).unionByName(output_df)
        self._publish(version, self._write(output_df), affected.files, batch)
        return matches

    def add_totals(
        self,
        increments_df: DataFrame,
        keys: Sequence[str],
        batch: BatchId | None = None,
    ) -> None:
        """Add increments to a table of running totals with one row per key. Null keys also form groups."""
        sums = [
            F.sum(name).alias(name) for name in self.schema.names if name not in keys
        ]
        aligned_df = increments_df.select(self.schema.names)
        self.rewrite(
            aligned_df.select(*keys),
            lambda df: df.union(aligned_df).groupBy(*keys).agg(*sums),
            batch,
        )

    def skip(self, batch: BatchId) -> None:
        """Mark a batch as processed without changing any rows."""
        version = self._current()
        if not version.includes(batch):
            self._publish(version, batch=batch)

    def compact(self) -> None:
        """Compact the table into evenly sized files after many small batches. No rows are marked as changed."""
        version = self._current()
        df = self._scan(
            version,
            _CHANGED_IN_VERSION_COL,
            lit(UpsertOutcome.KEPT).alias(OUTCOME_COLUMN),
        )
        self._publish(
            version,
            self._write(df if self.order_by else df.hint("rebalance")),
            version.files,
        )

    def truncate(self) -> None:
        """Remove all rows and delete the data files written by this process."""
        version = self._current()
        if version.files:
            self._publish(version, replaced=version.files)
        self.free_superseded(keep_versions=1)

    def free_superseded(self, keep_versions: int) -> None:
        """Delete this process's write directories that the latest `keep_versions` versions do not reference.

        Readers of those versions are unaffected. Files from earlier runs are not deleted; use
        `superseded_files` to list them.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        retained_versions = range(self.version_number(), 0, -1)[:keep_versions]
        referenced_writes = {
            write_id
            for number in retained_versions
            for write_id in self._versions.read(number)["files_written"]
        }
        owned_folders = _owned_write_folders[self._data.path]
        for folder in [
            folder for folder in owned_folders if folder.name not in referenced_writes
        ]:
            folder.remove()
            owned_folders.remove(folder)

    def superseded_files(self) -> list[str]:
        """List data files not in the current version. They are safe to delete once no reader or writer is active."""
        unreferenced_files = set(self._data.glob("*/part-*")) - set(
            self._current().files
        )
        return sorted((self._data / file).path for file in unreferenced_files)

    def _current(self) -> _Version:
        return _Version(**(self._versions.last() or {}))

    def _scan(self, version: _Version, *extra_columns: Column | str) -> DataFrame:
        paths = [(self._data / path).path for path in version.paths()]
        schema = StructType(self.schema.fields + _METADATA_FIELDS)
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self._data.path)
                .parquet(*paths)
            )
        else:
            df = create_small_df(self.spark, [], schema)
        return df.select(*self.schema.names, *extra_columns)

    def _scan_by_file(self, version: _Version) -> DataFrame:
        return self._scan(version, col("_metadata.file_name").alias(_FILE_COL))

    def _files_holding(
        self,
        version: _Version,
        keys_or_filter: DataFrame | Callable[[DataFrame], DataFrame],
    ) -> _Version:
        """Find the files with matching rows, reading only the required columns and collecting only file names."""
        if not version.files:
            return version
        target_df = self._scan_by_file(version)
        if isinstance(keys_or_filter, DataFrame):
            join_key = struct(keys_or_filter.columns).alias("key")
            candidates_df = target_df.filter(
                key_range_filter(keys_or_filter, keys_or_filter.columns[0])
            ).select(join_key, _FILE_COL)
            matched_df = lookup_join(
                candidates_df,
                keys_or_filter.select(join_key).distinct(),
                ["key"],
                "left_semi",
            )
        else:
            matched_df = keys_or_filter(target_df)
        return version.named(
            name for (name,) in matched_df.select(_FILE_COL).distinct().collect()
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*map(quoted, self.schema.names)).to(self.schema)

    def _write_new(
        self, base: _Version, df: DataFrame, in_key_order: bool = False
    ) -> _PendingWrite:
        metadata_exprs = (
            f"{base.number + 1}L AS {_CHANGED_IN_VERSION_COL}",
            f"'{UpsertOutcome.INSERTED}' AS {OUTCOME_COLUMN}",
        )
        return self._write(
            self._typed(df).selectExpr("*", *metadata_exprs), in_key_order
        )

    def _write(self, df: DataFrame, in_key_order: bool = False) -> _PendingWrite:
        """Write uncommitted data files. Range partitioning uses a row hash as a tiebreaker to spread skewed keys."""
        if self.order_by and not in_key_order:
            row_hash = expr(f"xxhash64({', '.join(map(quoted, self.schema.names))})")
            df = df.repartitionByRange(*self.order_by, row_hash).sortWithinPartitions(
                *self.order_by
            )
        folder = self._data.new_folder(f"{_WRITE_ID_COL}=")
        observation = Observation()
        _owned_write_folders[self._data.path].append(folder)
        count_exprs = expr("count(*) AS rows"), expr(
            f"count_if({OUTCOME_COLUMN} = '{UpsertOutcome.INSERTED}') AS inserted"
        )
        df.observe(observation, *count_exprs).write.parquet(
            folder.path, compression="zstd"
        )
        metrics = observation.get
        if not metrics["rows"]:
            folder.remove()
            return _PendingWrite()
        return _PendingWrite(
            self._data.glob(f"{folder.name}/part-*"),
            metrics["rows"],
            metrics["inserted"],
        )

    def _publish(
        self,
        base: _Version,
        pending_write: _PendingWrite = _PendingWrite(),
        replaced: Iterable[str] = (),
        batch: BatchId | None = None,
    ) -> None:
        removed_files = set(replaced)
        retained_files = base.only(lambda file: file not in removed_files).files
        retained_writes = {
            write_id: base.files_written[write_id]
            for write_id in map(_get_write_id, retained_files)
        }
        new_row_count = (
            None
            if None in (base.rows, pending_write.inserted)
            else base.rows + pending_write.inserted
        )
        version = _Version(
            number=base.number + 1,
            schema=self.schema.simpleString(),
            files=[*retained_files, *pending_write.files],
            files_written=retained_writes
            | dict(Counter(map(_get_write_id, pending_write.files))),
            rows=new_row_count if retained_files else pending_write.rows,
            last_write=(
                _get_write_id(pending_write.files[0]) if pending_write.files else None
            ),
            last_batch=base.last_batch if batch is None else batch,
            batch_names=(
                [*base.batch_names, batch]
                if isinstance(batch, str)
                else base.batch_names
            ),
        )
        self._versions.write(version.number, asdict(version))


def _get_write_id(file: str) -> str:
    return file.split("/")[0]
