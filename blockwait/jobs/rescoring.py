"""An index whose stored predictions can be rewritten after retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blockwait.models.wait_model import WaitModel
from blockwait.operators.documents import document_members, stored_gwei
from blockwait.sources.folders import VersionedTable, generate_batch_label
from blockwait.sources.schemas import DOCUMENT_SCHEMA
from blockwait.sources.storage import Location


class VersionedIndex:
    """A versioned index of JSON documents. Readers see a new version only once it is fully written."""

    def __init__(self, location: Location):
        self._generations = VersionedTable(
            location, f"{DOCUMENT_SCHEMA}, old_expected_time double", "json"
        )

    def fill(self, scored: DataFrame) -> None:
        """Overwrite the index with documents built from the scored transactions."""
        documents = scored.select(
            *document_members(), lit(None).cast("double").alias("old_expected_time")
        )
        self._generations.replace(documents, generate_batch_label())

    def rescore(self, model: WaitModel) -> None:
        """Recompute predictions from the stored documents alone, keeping previous values as ``old_expected_time``."""
        updates = {
            "old_expected_time": col("expected_time"),
            "expected_time": model.predict(stored_gwei()),
        }
        self._generations.replace(
            self.read().withColumns(updates), generate_batch_label()
        )

    def read(self) -> DataFrame:
        return self._generations.read()
