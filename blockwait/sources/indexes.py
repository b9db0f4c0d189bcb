"""Prediction document indexes, backed by Elasticsearch or a folder of JSON Lines files."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from blockwait.sources.folders import BatchTable, UpsertTable
from blockwait.sources.schemas import DOCUMENT_SCHEMA, LATEST_BY_HASH_SCHEMA
from blockwait.sources.storage import Location


class Index(Protocol):
    def append(self, documents: DataFrame, label: str) -> None:
        """Idempotently append a batch of documents, with one column per field plus ``document_id``."""


class FolderIndex:
    """An index stored as JSON Lines. ``extra_members`` adds fields after the standard document fields."""

    def __init__(self, location: Location, extra_members: str | None = None):
        self._batches = BatchTable(
            location,
            f"{DOCUMENT_SCHEMA}, {extra_members}" if extra_members else DOCUMENT_SCHEMA,
            "json",
        )

    def append(self, documents: DataFrame, label: str) -> None:
        self._batches.append(documents, label)

    def read(self) -> DataFrame:
        return self._batches.read()

    def read_labelled(self) -> DataFrame:
        """Read the documents with their batch label in the ``batch`` column."""
        return self._batches.read_labelled()


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index written through elasticsearch-hadoop. ``options`` are forwarded to the connector.

    The index is created if it doesn't exist. Retries are idempotent because documents are overwritten by ID.
    """

    nodes: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def append(self, documents: DataFrame, label: str) -> None:
        self._write(
            documents,
            {"es.mapping.id": "document_id", "es.mapping.exclude": "document_id"},
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert documents by ``tx_hash``."""
        self._write(df, {"es.mapping.id": "tx_hash", "es.write.operation": "upsert"})

    def _write(self, df: DataFrame, write_options: dict[str, str]) -> None:
        base_options = {
            "es.nodes": self.nodes,
            "es.resource": self.name,
            "es.index.auto.create": "true",
        }
        df.write.format("es").options(
            **{**base_options, **write_options, **self.options}
        ).mode("append").save()


def open_index(spark: SparkSession, address: str) -> Index:
    """Open the index at ``es://host:port[,host:port]/name[?option=value]`` or at a folder path."""
    url = urlsplit(address)
    if url.scheme != "es":
        return FolderIndex(Location(spark, address))
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(
            f"A search index is written es://host:port/name, not {address!r}."
        )
    return SearchIndex(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))


def open_keyed_index(spark: SparkSession, address: str) -> UpsertTable | SearchIndex:
    """Like :func:`open_index`, for an index that is upserted by ``tx_hash``."""
    index = open_index(spark, address)
    if isinstance(index, SearchIndex):
        return index
    return UpsertTable(Location(spark, address), LATEST_BY_HASH_SCHEMA, ["tx_hash"])
