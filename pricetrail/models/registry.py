"""Versioned model registry. New versions are published atomically and old ones are retained."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from pricetrail.functions.titles import TitleRules
from pricetrail.sources.ledger import Ledger

_MODEL_KEY = "model"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no saved model exists at the given path."""


@dataclass(frozen=True)
class SavedModel:
    """A model version and the title rules used to train it, which scoring must also use."""

    pipeline: PipelineModel
    rules: TitleRules
    version: int


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    path: str,
    rules: TitleRules = TitleRules(),
    **notes: Any,
) -> int:
    """Save the model as the current version at ``path`` and return its version number.

    Concurrent jobs loading the previous version are unaffected.
    """
    ledger = Ledger(spark, path)
    part = ledger.new_part(_MODEL_KEY)
    model.save(ledger.locate(part))
    ledger.commit(replace=[part], notes={"rules": asdict(rules), **notes})
    return ledger.version


def load_title_rules(ledger: Ledger) -> TitleRules:
    """Return the title rules saved with the ledger's model, or the defaults if there are none."""
    return TitleRules(
        **{name: tuple(v) for name, v in ledger.notes.get("rules", {}).items()}
    )


def load_model(
    spark: SparkSession, path: str, version: int | None = None
) -> SavedModel:
    """Load the given model version from ``path``, defaulting to the latest."""
    ledger = Ledger(spark, path, version)
    model_parts = ledger.parts(_MODEL_KEY)
    if not model_parts:
        raise ModelNotFoundError(f"no model has been saved at {path}; train one first")
    pipeline = PipelineModel.load(ledger.locate(model_parts[0]))
    return SavedModel(pipeline, load_title_rules(ledger), ledger.version)


@dataclass
class LatestModelLoader:
    """Caches the latest model for a long-running job and reloads it when the version changes."""

    path: str
    _loaded: SavedModel | None = None

    def get(self, spark: SparkSession) -> SavedModel | None:
        """Return the latest model, or None if none has been saved yet."""
        version = Ledger(spark, self.path).version
        if version and (self._loaded is None or self._loaded.version != version):
            self._loaded = load_model(spark, self.path, version)
        return self._loaded
