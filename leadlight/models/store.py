"""Save and load fitted models by name, so that scoring needs no training data."""

from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession

from leadlight.models.bayes import NaiveBayes
from leadlight.models.elastic_net import ElasticNet
from leadlight.sources.stored import StoredTable

Model = NaiveBayes | ElasticNet
MODEL_KINDS = {model_cls.__name__: model_cls for model_cls in (NaiveBayes, ElasticNet)}


class UnknownModelError(LookupError):
    """Raised when no model is saved under the requested name."""


class ModelStore:
    """A folder with one table per model: per-level values as rows, other fields as metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> StoredTable:
        """Validate the model name and return its backing table."""
        if not name.replace("-", "_").isidentifier():
            raise ValueError(f"{name!r} is not a plain model name")
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def save(self, name: str, model: Model, **metadata: Any) -> None:
        """Save a model atomically, so scoring jobs see either the old or the new version."""
        settings = {
            f.name: getattr(model, f.name) for f in fields(model) if f.name != "table"
        }
        self.table(name).replace(
            model.table, kind=type(model).__name__, settings=settings, **metadata
        )

    def load(self, name: str) -> Model:
        """Load the latest model saved under `name`."""
        table = self.table(name)
        if not table.exists:
            raise UnknownModelError(
                f"no model named {name!r} is saved in {self.folder}"
            )
        return MODEL_KINDS[table.notes["kind"]](table.read(), **table.notes["settings"])
