"""Control table that tracks each source table's watermark column, watermark and landed batches."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, row_number

from starwharf.operators.incremental import Watermark
from starwharf.sales import WATERMARK_COLUMNS
from starwharf.sources.files import CommitLog, SharedPath

CONTROL_SCHEMA = (
    "table_name string, entry_no bigint, load_column string, mark string, "
    "batch_folder string, rows_landed bigint"
)


@dataclass(frozen=True)
class ControlEntry:
    """A table's state after one event. Entries for extracts also identify the landed batch.

    `highest_key` is the highest key that a live source had assigned as of the last incremental extract.
    """

    table_name: str
    entry_no: int = 0
    load_column: str | None = None
    mark: str | None = None
    batch_folder: str | None = None
    rows_landed: int | None = None
    highest_key: int | None = None


class ControlTable:
    """Stores one append-only log per table so that tables can be extracted independently.

    A single entry atomically registers a batch and advances the watermark, so a failure at any point
    cannot cause rows to be skipped or landed twice.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def seed(
        self,
        watermarks: Mapping[str, Watermark] | None = None,
        load_columns: Mapping[str, str | None] = WATERMARK_COLUMNS,
    ) -> None:
        """Initialize each table's watermark column and watermark, which defaults to null.

        Tables that already have a watermark column are skipped, so reseeding never changes a watermark.
        """
        for table_name, load_column in load_columns.items():
            state = self.current(table_name)
            if state.entry_no == 0 or (load_column and not state.load_column):
                initial_watermark = _serialize_watermark(
                    (watermarks or {}).get(table_name)
                )
                self._write(
                    ControlEntry(
                        table_name, state.entry_no + 1, load_column, initial_watermark
                    )
                )

    def current(self, table_name: str) -> ControlEntry:
        entry = self._journal(table_name).last()
        return ControlEntry(**entry) if entry else ControlEntry(table_name)

    def set_mark(self, table_name: str, watermark: Watermark) -> None:
        """Override a table's watermark. Pass None to restart the next extract from the beginning."""
        state = self.current(table_name)
        self._write(
            ControlEntry(
                table_name,
                state.entry_no + 1,
                state.load_column,
                _serialize_watermark(watermark),
            )
        )

    def add_batch(
        self,
        previous: ControlEntry,
        batch_folder: str,
        watermark: str | None,
        rows_landed: int | None = None,
        highest_key: int | None = None,
    ) -> ControlEntry:
        """Register a fully written batch. Fails if `previous` is no longer the table's latest entry."""
        highest_key = previous.highest_key if highest_key is None else highest_key
        entry = ControlEntry(
            previous.table_name,
            previous.entry_no + 1,
            previous.load_column,
            watermark,
            batch_folder,
            rows_landed,
            highest_key,
        )
        self._write(entry)
        return entry

    def batches(self, table_name: str, after: int = 0) -> list[ControlEntry]:
        """Return the batches registered after the given entry number, oldest first."""
        commit_log = self._journal(table_name)
        entries = (
            ControlEntry(**commit_log.read(n))
            for n in range(after + 1, commit_log.last_number() + 1)
        )
        return [entry for entry in entries if entry.batch_folder]

    def read(self) -> DataFrame:
        """Return all control entries for all tables."""
        reader = self._folder.spark.read.schema(CONTROL_SCHEMA)
        return reader.json(self._folder.path, recursiveFileLookup=True)

    def extract_log(self) -> DataFrame:
        """Return each table's extracts, numbered from 1, with the watermarks before and after and the row count."""
        entry_window = Window.partitionBy("table_name").orderBy("entry_no")
        entries_df = self.read().withColumn(
            "mark_before", lag("mark").over(entry_window)
        )
        return entries_df.filter("rows_landed IS NOT NULL").select(
            row_number().over(entry_window).alias("run_no"),
            "table_name",
            "mark_before",
            col("mark").alias("mark_after"),
            "rows_landed",
        )

    def _journal(self, table_name: str) -> CommitLog:
        return CommitLog(self._folder / table_name)

    def _write(self, entry: ControlEntry) -> None:
        self._journal(entry.table_name).write(entry.entry_no, asdict(entry))


def _serialize_watermark(watermark: Watermark) -> str | None:
    return None if watermark is None else str(watermark)
