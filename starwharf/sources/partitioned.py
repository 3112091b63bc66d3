"""A Hive-style partitioned Parquet directory that other tools can read without this library."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwharf.sources.files import OwnFolder, SharedPath


class PartitionedFolder:
    """A Parquet dataset whose `<path>/data` holds exactly the current rows, partitioned by `partition_by`.

    New data is fully written to a staging directory and then renamed into place, so a failed write changes
    nothing. Replaced data is moved to `<path>/replaced` rather than deleted. A partition is briefly missing
    between these two renames; if a job fails at that point, rerunning it restores the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._root = SharedPath(spark, path)
        self.data = self._root / "data"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.data.path)

    def start_with(self, df: DataFrame) -> None:
        """Initialize the dataset with `df` unless its data directory already exists."""
        if not self.data.exists():
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with `df`."""
        staging_folder = self._write(df)
        if self.data.exists():
            self.data.move_to(self._new_attic())
        staging_folder.move_to(self.data)

    def replace_partitions(self, df: DataFrame, partition_values: Collection) -> None:
        """Overwrite only the partitions for `partition_values` (dates or numbers) with `df`."""
        target_partitions = {
            f"{self.partition_by}={value}" for value in partition_values
        }
        staging_folder = self._write(df)
        backup_folder = self._new_attic()
        try:
            staged_partitions = set(staging_folder.glob(f"{self.partition_by}=*"))
            if unexpected_partitions := staged_partitions - target_partitions:
                raise ValueError(
                    f"rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
                )
            for partition in sorted(target_partitions):
                if (self.data / partition).exists():
                    (self.data / partition).move_to(backup_folder / partition)
                if partition in staged_partitions:
                    (staging_folder / partition).move_to(self.data / partition)
        finally:
            staging_folder.remove()

    def _write(self, df: DataFrame) -> OwnFolder:
        """Write `df` to a staging directory, rebalancing to coalesce small partitions and split large ones."""
        staging_folder = self._root.new_folder("_draft-")
        df.hint("rebalance", self.partition_by).write.parquet(
            staging_folder.path, partitionBy=self.partition_by
        )
        return staging_folder

    def _new_attic(self) -> OwnFolder:
        return (self._root / "replaced").new_folder("")
