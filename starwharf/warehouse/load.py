"""Load landed batches into the raw zone through staging tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starwharf.operators.key_ranges import key_range_filter_from_summary, key_summary
from starwharf.operators.records import parse_records
from starwharf.operators.upsert import AmbiguousMatchError
from starwharf.session import run_concurrently
from starwharf.sources.dataset import filter_table_records
from starwharf.sources.landing import read_lines, write_batches
from starwharf.sources.table import StoredTable
from starwharf.warehouse.control import ControlEntry
from starwharf.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

# Maximum number of pending batches validated concurrently. They are still applied sequentially.
NUM_STAGING_SLOTS = 8


class BatchRejected(ValueError):
    """Raised when an entire landed batch is rejected. The raw table is left unchanged."""


class BatchLoadResult(NamedTuple):
    """Result of loading one batch: the number of existing rows matched, or the rejection cause and details."""

    table_name: str
    batch_folder: str
    rows_matched: int = 0
    cause: str | None = None
    rejection: str | None = None


class StagedBatch(NamedTuple):
    """A batch in its staging table, with a range filter on its first key column and any validation error."""

    batch: ControlEntry
    table: StoredTable
    key_range: Column | None = None
    fault: str | None = None


def load_table(
    warehouse: Warehouse, table_name: str, skip_rejected: bool = False
) -> list[BatchLoadResult]:
    """Upsert each of the table's pending batches atomically, oldest first.

    A batch is rejected if it contains an invalid record or multiple records for an existing key.
    Rejection raises `BatchRejected` and leaves the batch at the head of the queue. With `skip_rejected`,
    the batch is reported and permanently skipped, and loading continues with the next one.
    """
    raw_table, results = warehouse.raw(table_name), []
    pending_batches = warehouse.control.batches(
        table_name, after=raw_table.last_batch() or 0
    )
    for offset in range(0, len(pending_batches), NUM_STAGING_SLOTS):
        with staged(
            warehouse, *pending_batches[offset : offset + NUM_STAGING_SLOTS]
        ) as staged_batches:
            results += [
                _load_batch(warehouse, batch, skip_rejected) for batch in staged_batches
            ]
    return results


@contextmanager
def staged(warehouse: Warehouse, *batches: ControlEntry) -> Iterator[list[StagedBatch]]:
    """Validate and stage batches concurrently in separate staging tables, which are truncated on exit."""
    tables = [
        warehouse.staging(batch.table_name, slot) for slot, batch in enumerate(batches)
    ]
    try:
        yield run_concurrently(
            warehouse.spark,
            [partial(_stage_batch, warehouse, *pair) for pair in zip(batches, tables)],
        )
    finally:
        for table in tables:
            table.truncate()


def restore_batches(
    warehouse: Warehouse, archive: DataFrame, table_name: str
) -> list[ControlEntry]:
    """Restore a table's archived batches to the landing zone and queue them for loading in batch date order."""
    spec = warehouse.raw_tables[table_name]
    folder = warehouse.landing(table_name).new_folder("restored-")
    state = warehouse.control.current(table_name)
    batches = []
    for subfolder in write_batches(
        filter_table_records(archive, spec), spec, folder.path
    ).values():
        state = warehouse.control.add_batch(
            state, f"{folder.name}/{subfolder}", state.mark
        )
        batches.append(state)
    return batches


def _stage_batch(
    warehouse: Warehouse, batch: ControlEntry, table: StoredTable
) -> StagedBatch:
    if batch.rows_landed == 0:
        table.truncate()
        return StagedBatch(batch, table)
    spec = warehouse.raw_tables[batch.table_name]
    observation = Observation()
    records_df = parse_records(
        read_lines(warehouse.spark, warehouse.batch_path(batch), spec), spec
    )
    key = spec.keys[0]
    metric_exprs = count("reason").alias("unsound"), F.min("reason").alias("check")
    table.replace(
        records_df.observe(
            observation, *metric_exprs, key_summary(records_df, key).alias("keys")
        )
    )
    metrics = observation.get
    error = (
        f"{metrics['unsound']} unsound record(s), one in the {metrics['check']} check"
        if metrics["unsound"]
        else None
    )
    return StagedBatch(
        batch, table, key_range_filter_from_summary(key, metrics["keys"]), error
    )


def _load_batch(
    warehouse: Warehouse, staged_batch: StagedBatch, skip_rejected: bool
) -> BatchLoadResult:
    result = _upsert_staged(warehouse, staged_batch)
    staged_batch.table.truncate()
    warehouse.add_report("loads", [result])
    if result.rejection:
        message = f"{result.table_name}: batch {result.batch_folder} rejected: {result.rejection}"
        if not skip_rejected:
            raise BatchRejected(message)
        log.warning(message)
    else:
        log.info(
            "%s: loaded batch %s, matching %d row(s)",
            result.table_name,
            result.batch_folder,
            result.rows_matched,
        )
    warehouse.raw(result.table_name).skip(staged_batch.batch.entry_no)
    return result


def _upsert_staged(warehouse: Warehouse, staged_batch: StagedBatch) -> BatchLoadResult:
    spec = warehouse.raw_tables[staged_batch.batch.table_name]
    raw_table = warehouse.raw(spec.name)
    make_result = partial(BatchLoadResult, spec.name, staged_batch.batch.batch_folder)
    if staged_batch.fault:
        return make_result(cause="unsound record", rejection=staged_batch.fault)
    if staged_batch.table.is_blank():
        return make_result()
    try:
        matches = raw_table.upsert(
            staged_batch.table.read(),
            spec.keys,
            spec.insert_only,
            staged_batch.batch.entry_no,
            staged_batch.key_range,
        )
    except AmbiguousMatchError as error:
        return make_result(cause="repeated key", rejection=str(error))
    return make_result(matches.count)
