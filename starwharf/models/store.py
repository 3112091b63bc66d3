"""Storage for fitted models and their evaluation metrics."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from starwharf.sources.files import CommitLog, SharedPath
from starwharf.sources.scratch import scratch_dir

log = logging.getLogger(__name__)


class ModelStore:
    """An append-only store of models and reports, in scratch space by default. Reads return the latest entry."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._folder = SharedPath(spark, path or scratch_dir(spark, "model"))
        self._models = CommitLog(self._folder / "models")
        self._reports = CommitLog(self._folder / "reports")

    def save(self, model: PipelineModel) -> None:
        model_dir = self._folder.new_folder("model-")
        model.save(model_dir.path)
        self._models.append({"folder": model_dir.name})

    def load(self) -> PipelineModel:
        return PipelineModel.load((self._folder / self._models.last()["folder"]).path)

    def report(self, **metrics) -> None:
        log.info("model quality in %s: %s", self._folder.path, metrics)
        self._reports.append(metrics)

    def last_report(self) -> dict:
        return self._reports.last()
