"""Replay stored tables through a streaming job for backfills or testing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from starwharf.session import run_concurrently
from starwharf.sources.files import SharedPath
from starwharf.streaming.job import StreamJob


def replay(
    job: StreamJob, *tables: DataFrame, deliveries: int = 3, seed: int = 0
) -> DataFrame:
    """Stream every row of the tables through the job, unchanged, and return the job's result.

    Rows are randomly split into `deliveries` batches of Parquet files. After each batch is delivered, the job
    starts from its checkpoint, processes the new files and stops. An interrupted replay resumes where it left off.
    """
    spark = job.folder.spark
    feeds = [job.folder / "feeds" / str(index) for index in range(len(tables))]
    split_tasks = (
        partial(_split_into_micro_batches, df, feed, deliveries, seed + index)
        for index, (df, feed) in enumerate(zip(tables, feeds))
    )
    streams = run_concurrently(spark, split_tasks)
    for batch_index in range(deliveries):
        for feed in feeds:
            batch_dir = feed / "pending" / f"_delivery={batch_index}"
            if batch_dir.exists():
                batch_dir.move_to(feed / "inbox" / str(batch_index))
        job.catch_up(*streams)
    return job.read()


def _split_into_micro_batches(
    rows: DataFrame, feed: SharedPath, deliveries: int, seed: int
) -> DataFrame:
    """Write a table's pending batches, unless already written, and return a stream over the inbox directory."""
    if not (feed / "pending").exists():
        temp_dir = feed.new_folder("draft-")
        batched_df = rows.withColumn("_delivery", floor(rand(seed) * deliveries))
        batched_df.write.parquet(temp_dir.path, partitionBy="_delivery")
        temp_dir.move_to(feed / "pending")
    return feed.spark.readStream.schema(rows.schema).parquet(
        (feed / "inbox" / "*").path
    )
