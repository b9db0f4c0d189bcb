"""Helpers for reading documents and filtering them by an operator's results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# ASCII whitespace, matching the delimiters of ``bytes.split``. A word is a run of any other characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents in ``corpus_dir``: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the quality labels in ``corpus_dir``: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping rows with a null id and treating null text as empty."""
    valid_docs = documents.where(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def version() -> Column:
    """Return a content hash that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(text_or_empty()).alias("version")


def deduplicate_by_id(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the row with the lowest ``version`` for each ``doc_id``, so all operators select the same text."""
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("version", *tie_breakers)
    )
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def wrap_rows_in_struct(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and the original ``row``, nested in a struct to avoid column name collisions."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), version(), struct("*").alias("row")
    )


def filter_documents_by_id(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the documents listed in ``doc_ids``, deduplicated by ``doc_id`` and with their columns unchanged."""
    return deduplicate_by_id(
        wrap_rows_in_struct(documents).join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
    ).select("row.*")
