"""Quality filters: two fixed rules, plus outlier detection within each language and source."""

from __future__ import annotations

import itertools
import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    lit,
    log,
    sqrt,
    to_json,
    try_divide,
    when,
)

from blockwait.llm.batches import map_texts
from blockwait.llm.corpus import WHITE_SPACE, select_texts, version
from blockwait.llm.robust_scatter import RobustScatter, chi_square_quantile
from blockwait.operators.joins import LookupTable, join_lookup
from blockwait.session import materialize, materialize_columnar

SYMBOLS = "#*$%&|<>"

# Whitespace and UTF-8 continuation bytes don't count toward a word's character length.
_NOT_WORD_CHARACTERS = [*WHITE_SPACE.encode(), *range(0x80, 0xC0)]
_COUNTED_BYTE_SETS = [
    list(chars.encode()) for chars in (SYMBOLS, string.ascii_uppercase, string.digits)
]
_BYTE_CLASSES = np.array(
    [
        ~np.isin(range(256), _NOT_WORD_CHARACTERS),
        *(np.isin(range(256), byte_set) for byte_set in _COUNTED_BYTE_SETS),
    ],
    np.int64,
)


class TextStatistics(NamedTuple):
    """Word, character and repetition counts for a single text.

    ``word_chars`` counts the code points in words. A duplicate line is a non-blank line equal to an earlier line.
    A repeated word is part of a word trigram that occurs more than once, including the trigram's first occurrence.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_dup_lines: int
    n_repeat_words: int


def _count_repeated_words(words: list[bytes]) -> int:
    word_ids = np.fromiter(
        map({}.setdefault, words, itertools.count()), np.int64, len(words)
    )
    prefixes = word_ids[:-2] * len(word_ids) + word_ids[1:-1]
    suffixes = word_ids[2:]
    order = np.lexsort((suffixes, prefixes))
    is_duplicate = (np.diff(prefixes[order]) == 0) & (np.diff(suffixes[order]) == 0)
    repeated_mask = np.zeros(len(word_ids), bool)
    repeated_mask[
        np.concatenate([order[:-1][is_duplicate], order[1:][is_duplicate]])[:, None]
        + np.arange(3)
    ] = True
    return int(repeated_mask.sum())


def statistics_of(text: bytes) -> TextStatistics:
    """Compute the statistics of a UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return TextStatistics(
        len(words),
        *class_counts.tolist(),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _build_features() -> dict[str, tuple[Column, float]]:
    """Return each feature's expression and resolution, the smallest difference that is relevant to quality.

    The log and arcsine square root transforms stabilize the variance, making it roughly independent of the mean.
    """

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(try_divide(numerator, denominator)))

    return {
        "length": (log("n_words"), 1.0),
        "word_length": (log(try_divide("word_chars", "n_words")), 0.1),
        "symbols": (arcsine_ratio("n_symbols", "word_chars"), 0.03),
        "capitals": (arcsine_ratio("n_capitals", "word_chars"), 0.05),
        "digits": (arcsine_ratio("n_digits", "word_chars"), 0.1),
        "duplicate_lines": (arcsine_ratio("n_dup_lines", "n_words"), 0.05),
        "repeats": (arcsine_ratio("n_repeat_words", "n_words"), 0.15),
    }


def _assign_cohorts(df: DataFrame, min_group_size: int) -> DataFrame:
    """Map each ``cell`` to the ``group`` used to fit it: its own, a per-language pool of small cells, or a catch-all."""
    cells = materialize(df.groupBy("cell", "language").count()).withColumn(
        "group", lit(None).cast("string")
    )
    for pool_key in (col("cell"), col("language"), lit("rest")):
        pooled = cells.withColumn("pool", pool_key)
        pool_sizes = (
            pooled.where(col("group").isNull())
            .groupBy("pool")
            .agg(F.sum("count").alias("size"))
        )
        group = coalesce("group", when(col("size") >= min_group_size, col("pool")))
        cells = join_lookup(pooled, pool_sizes, ["pool"], "left").select(
            "cell", "language", "count", group.alias("group")
        )
    return cells.where(col("group").isNotNull()).select("cell", "group")


def evaluate_quality(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail_prob: float = 1e-6,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the :class:`TextStatistics` fields, ``base_failed``, ``distance`` and ``kept`` per input row.

    The base rules reject texts that are empty, have too few words or have too many repeated words. The rest are fitted
    per cell, a (``lang``, ``source``) pair in which null is a regular value. A text is rejected as an outlier if its
    Mahalanobis distance has a tail probability below ``tail_prob`` under a normal distribution. Cells with fewer than
    ``min_group_size`` texts are pooled by language, then across languages. If that pool is still too small,
    ``distance`` is null and only the base rules apply. Texts are deduplicated within each cell before fitting, so a
    heavily duplicated text can't dominate the fit.

    Texts are not truncated, and null text is treated as empty. Rows with a null id are dropped, extra columns are
    ignored regardless of name, and empty input returns no rows.
    """
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    cell_key = to_json(array(lang, source))
    language_key = to_json(array(lang))
    stats = map_texts(
        select_texts(
            documents, version(), cell_key.alias("cell"), language_key.alias("language")
        ),
        lambda chunk: list(
            zip(*map(statistics_of, chunk.cast(pa.binary()).to_pylist()))
        ),
        ", ".join(f"{name} long" for name in TextStatistics._fields),
    )
    n_words = col("n_words")
    base_failed = (n_words < max(1, min_words)) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    stats = materialize_columnar(stats.withColumn("base_failed", base_failed))

    features = _build_features()
    feature_vectors = stats.withColumns(
        {name: expr for name, (expr, _) in features.items()}
    )
    base_passed = feature_vectors.where("NOT base_failed").select(
        "cell", "language", "version", *features
    )
    deduplicated = materialize_columnar(base_passed.distinct())
    cohorts = LookupTable(
        materialize(_assign_cohorts(deduplicated, min_group_size)), ["cell"]
    )
    training_data = materialize_columnar(
        cohorts.join_to(deduplicated).select("group", *features)
    )
    scatter = RobustScatter(
        training_data, {name: resolution for name, (_, resolution) in features.items()}
    )

    is_outlier = col("distance") > math.sqrt(
        chi_square_quantile(1 - tail_prob, len(features))
    )
    is_kept = ~col("base_failed") & ~is_outlier.eqNullSafe(True)
    scored = scatter.with_distances(cohorts.join_to(feature_vectors, "left"))
    return scored.select(
        "doc_id",
        *TextStatistics._fields,
        "base_failed",
        "distance",
        is_kept.alias("kept"),
    )
