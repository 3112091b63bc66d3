"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starwharf.sources.files import OwnFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path accessible to all executors. It is deleted when the application exits."""
    return _create_scratch_folder(spark, prefix).path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, lets several steps reuse the result and gives the optimizer its actual size.
    """
    spark = rows.sparkSession
    folder = _create_scratch_folder(spark, "rows")
    rows.write.parquet(folder.path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized[materialized_df] = folder
    return materialized_df


@contextmanager
def last_use_of(rows: DataFrame) -> Iterator[None]:
    """Delete the files of a `materialize` result after the block. Lets loops retain only one iteration's data."""
    yield
    if folder := _materialized.pop(rows, None):
        folder.remove()


def materialize_and_measure(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialized DataFrame followed by the values of `aggregates`, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(agg.alias(str(i)) for i, agg in enumerate(aggregates))
        )
    )
    metrics = observation.get
    return materialized_df, *(metrics[str(i)] for i in range(len(aggregates)))


def materialize_as_view(rows: DataFrame, view_name: str) -> DataFrame:
    """Materialize a DataFrame and register it as a temporary view for later SQL in this session."""
    materialize(rows).createOrReplaceTempView(view_name)
    return rows.sparkSession.table(view_name)


def _create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    shared = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return _get_session_folder(spark, shared).new_folder(f"{prefix}-")


@cache
def _get_session_folder(spark: SparkSession, shared: str | None) -> OwnFolder:
    if shared is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared = tempfile.gettempdir()
    folder = SharedPath(spark, shared).new_folder("starwharf-")
    folder.remove_at_exit()
    return folder
