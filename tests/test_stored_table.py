from datetime import date
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from starwharf.operators.upsert import AmbiguousMatchError
from starwharf.sources.files import ConcurrentWrite, CommitLog, SharedPath
from starwharf.sources.partitioned import PartitionedFolder
from starwharf.sources.scratch import last_use_of, materialize, scratch_dir
from starwharf.sources.table import StoredTable
from tests.support import assert_rows_equal

SCHEMA = "key bigint, value bigint"


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a table, 100% odd")


@pytest.fixture
def table(spark, frame, path) -> StoredTable:
    table = StoredTable(spark, path, SCHEMA)
    table.append(frame(SCHEMA, (1, 10), (2, 20)).coalesce(1))
    table.append(frame(SCHEMA, (3, 30), (None, 40)).coalesce(1))
    return table


ROWS = [(1, 10), (2, 20), (3, 30), (None, 40)]


def test_new_table_is_empty_with_declared_schema(spark, path):
    table = StoredTable(spark, path, SCHEMA)
    table.create()
    assert table.read().dtypes == [("key", "bigint"), ("value", "bigint")]
    assert table.count() == 0


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).select(
        col("id").alias("key"), expr("1 DIV (id - 99) AS value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows_equal(table.read(), ROWS)


def test_ambiguous_upsert_leaves_table_unchanged_without_orphan_files(frame, table):
    with pytest.raises(AmbiguousMatchError):
        table.upsert(frame(SCHEMA, (1, 11), (1, 11), (9, 90)), ["key"])
    assert_rows_equal(table.read(), ROWS)
    assert table.superseded_files() == []


def test_reads_have_snapshot_isolation(frame, table):
    snapshot_df = table.read()
    table.replace(frame(SCHEMA, (9, 90)))
    assert_rows_equal(snapshot_df, ROWS)
    assert len(table.superseded_files()) == 2


def test_upsert_rewrites_only_files_with_matching_keys(frame, table, as_if_large):
    untouched_files = set(table.read_last_write().inputFiles())
    assert table.upsert(frame(SCHEMA, (2, 21), (9, 90)), ["key"]).count == 1
    assert untouched_files < set(table.read().inputFiles())
    assert len(table.superseded_files()) == 1
    assert_rows_equal(table.read(), [(1, 10), (2, 21), (3, 30), (None, 40), (9, 90)])


def test_rewrite_by_predicate_transforms_all_rows_of_matching_files_only(
    table, as_if_large
):
    table.rewrite(
        lambda df: df.filter("value > 30"),
        lambda df: df.withColumn("value", -col("value")),
    )
    assert_rows_equal(table.read(), [(1, 10), (2, 20), (3, -30), (None, -40)])


def test_outcomes_reflect_only_latest_upsert(frame, table, as_if_large):
    table.upsert(frame(SCHEMA, (2, 21), (9, 90)), ["key"])
    table.upsert(frame(SCHEMA, (3, 31)), ["key"])
    assert_rows_equal(
        table.read_with_outcome().filter("upsert_outcome <> 'kept'"),
        [(3, 31, "changed")],
    )


def test_noop_upsert_counts_matches_without_rewriting_files(frame, table):
    files_before = table.current_files()
    assert table.upsert(frame(SCHEMA, (1, 10), (3, 30)), ["key"]).count == 2
    assert table.current_files() == files_before


def test_change_tracking_survives_later_upserts_and_compaction(frame, table):
    version = table.version_number()
    table.upsert(frame(SCHEMA, (1, 10), (2, 21)), ["key"])
    table.upsert(frame(SCHEMA, (2, 22), (9, 90)), ["key"])
    table.compact()
    assert_rows_equal(table.read_changed_since(version), [(2, 22), (9, 90)])


def test_row_count_tracks_upsert_rewrite_and_append(frame, table):
    counts = [table.count()]
    table.upsert(frame(SCHEMA, (2, 21), (9, 90), (9, 91)), ["key"])
    counts.append(table.count())
    table.rewrite(frame("key bigint", (3,)), lambda df: df.filter("key IS NULL"))
    counts.append(table.count())
    table.append(frame(SCHEMA))
    assert [*counts, table.count()] == [4, 6, 5, 5]


def test_append_rejects_missing_column(frame, table):
    with pytest.raises(PySparkException, match="`value` cannot be resolved"):
        table.append(frame("key bigint, valeu bigint", (5, 50)))


def test_add_totals_matches_null_key_in_another_file(frame, table, as_if_large):
    table.add_totals(frame(SCHEMA, (None, 1), (1, 1), (1, 1), (7, 7)), ["key"])
    assert_rows_equal(table.read(), [(1, 12), (2, 20), (3, 30), (None, 41), (7, 7)])


def test_batch_is_applied_exactly_once_across_table_instances(
    spark, frame, table, path
):
    batch_df = frame(SCHEMA, (1, 1))
    table.add_totals(batch_df, ["key"], batch=0)
    reopened = StoredTable(spark, path, SCHEMA)
    reopened.add_totals(batch_df, ["key"], batch=0)
    reopened.append(batch_df, batch=0)
    reopened.upsert(batch_df, ["key"], batch=0)
    assert_rows_equal(reopened.read().filter("key = 1"), [(1, 11)])


def test_write_based_on_stale_version_is_rejected(spark, frame, table, path):
    def delete_with_concurrent_append(stored_df):
        StoredTable(spark, path, SCHEMA).append(frame(SCHEMA, (5, 50)))
        return stored_df.limit(0)

    with pytest.raises(ConcurrentWrite):
        table.rewrite(frame("key bigint", (1,)), delete_with_concurrent_append)
    assert_rows_equal(table.read(), [*ROWS, (5, 50)])


def test_compaction_preserves_rows_and_last_batch_id(frame, table):
    table.append(frame(SCHEMA, (5, 50)), batch=4)
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert table.last_batch() == 4
    assert_rows_equal(table.read(), [*ROWS, (5, 50)])


def test_free_superseded_keeps_files_of_retained_versions(frame, table):
    table.replace(frame(SCHEMA, (8, 80)))
    snapshot_df = table.read()
    table.replace(frame(SCHEMA, (9, 90)))
    table.free_superseded(keep_versions=2)
    assert len(table.superseded_files()) == len(snapshot_df.inputFiles())
    assert_rows_equal(snapshot_df, [(8, 80)])
    table.truncate()
    assert (table.count(), table.superseded_files()) == (0, [])


def test_truncate_does_not_delete_files_written_by_another_run(
    spark, table, path, tmp_path
):
    copied_table = StoredTable(spark, str(copytree(path, tmp_path / "copy")), SCHEMA)
    copied_table.truncate()
    assert (copied_table.count(), len(copied_table.superseded_files())) == (0, 2)


def test_replace_partitions_overwrites_only_listed_partitions(spark, frame, path):
    schema, (jan, feb, mar) = "n int, month date", (
        date(2024, month, 1) for month in (1, 2, 3)
    )
    folder = PartitionedFolder(spark, path, schema, "month")
    folder.replace(frame(schema, (1, jan), (2, feb), (3, mar), (4, None)))
    files_before = set(folder.read().inputFiles())

    folder.replace_partitions(frame(schema, (5, jan)), [jan, feb])
    with pytest.raises(ValueError, match="outside the partitions"):
        folder.replace_partitions(frame(schema, (6, mar)), [jan])
    assert_rows_equal(folder.read(), [(5, jan), (3, mar), (4, None)])
    assert len(files_before & set(folder.read().inputFiles())) == 2
    assert len(list(Path(path, "replaced").glob("*/month=*/*.parquet"))) == 2


def test_commit_log_returns_latest_record(spark, path):
    for number in range(1, 12):
        CommitLog(SharedPath(spark, path)).append({"n": number})
        assert CommitLog(SharedPath(spark, path)).last() == {"n": number}


def test_scratch_dir_is_under_session_checkpoint_dir(spark, frame):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir(spark, "x").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(frame(SCHEMA, (1, 1))).inputFiles()
    )


def test_last_use_of_deletes_only_materialized_files(frame, table):
    stored_df = table.read()
    materialized_df = materialize(frame(SCHEMA, (1, 1)))
    with last_use_of(stored_df), last_use_of(materialized_df):
        union_df = materialize(stored_df.union(materialized_df))
    assert not any(
        SharedPath(table.spark, file).exists() for file in materialized_df.inputFiles()
    )
    assert (union_df.count(), stored_df.count()) == (5, 4)
