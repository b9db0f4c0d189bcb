"""Exact deduplication by progressive refinement: compare by length, then prefix hash, then full hash.

The two cheap keys distinguish most texts, so only the remaining candidates are hashed in full. Text is never shuffled:
each step passes its candidate groups to the next as a size-bounded filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from blockwait.llm.corpus import (
    WHITE_SPACE,
    filter_documents_by_id,
    deduplicate_by_id,
    select_texts,
    version,
)
from blockwait.llm.sieve import flag_possible_matches, filter_possible_matches
from blockwait.operators.joins import salted_join
from blockwait.session import materialize


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace to normalize text for comparison."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().where(col("count") > 1).select(*key_cols)


def _hash_duplicate_candidates(documents: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each document's ``code_points`` and ``digest``, which is null if a cheaper key proves it unique."""
    body = remove_whitespace(col("text")).cast("binary")
    normalized = select_texts(documents).select(
        "doc_id", version(), length("text").alias("code_points"), body.alias("body")
    )
    prefix_hash = xxhash64(substring("body", 1, prefix_bytes))
    keyed = normalized.withColumns({"length": length("body"), "prefix": prefix_hash})

    blocking_keys = materialize(keyed.select("length", "prefix"))
    same_length = filter_possible_matches(
        blocking_keys, _find_duplicate_keys(blocking_keys, "length")
    )
    flagged = flag_possible_matches(
        keyed, _find_duplicate_keys(same_length, "length", "prefix"), "survives"
    )
    digest = when(col("survives"), unhex(sha2("body", 256)))
    return deduplicate_by_id(
        flagged.select("doc_id", "version", "code_points", digest.alias("digest"))
    ).drop("version")


def find_exact_duplicates(documents: DataFrame, prefix_bytes: int = 64) -> DataFrame:
    """Return one row per document: ``doc_id``, its group's canonical ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts are all equal. Each group keeps the
    text with the most code points, breaking ties by lowest ``doc_id``. Rows with the same ``doc_id`` count as one
    document. ``prefix_bytes`` only affects the amount of unnecessary hashing, never the result.

    Text is never truncated, and null text is treated as empty. Rows with a null id are dropped, extra columns are
    ignored regardless of their names, and empty input produces empty output.
    """
    hashed = materialize(_hash_duplicate_candidates(documents, prefix_bytes))
    candidates = hashed.where(col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.min(struct(-col("code_points"), "doc_id"))["doc_id"].alias("keep_id"),
        count("*").alias("group_size"),
    )
    grouped = salted_join(candidates, materialize(groups), ["digest"]).select(
        "doc_id", "keep_id", "group_size"
    )
    unique = hashed.where(col("digest").isNull()).select("doc_id", "doc_id", lit(1))
    return grouped.union(unique).withColumn("kept", col("doc_id") == col("keep_id"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by :func:`find_exact_duplicates`, with their columns unchanged."""
    return filter_documents_by_id(
        documents, find_exact_duplicates(documents).where("kept")
    )
