"""A quality classifier that trains subword embeddings on a bounded labelled sample, then scores the full corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    octet_length,
    xxhash64,
)

from blockwait.llm import subwords
from blockwait.llm.batches import limit_arrow_batch_size, split_text_batches
from blockwait.llm.corpus import deduplicate_by_id, select_texts, version, text_or_empty

# A sampled text may use at most 1/_MIN_EXAMPLES of the byte budget, so a few long texts can't exhaust it.
_MIN_EXAMPLES = 16


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of IDs excluded from training and reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample labelled texts in deterministic hash order until either limit is reached. Only sizes are shuffled."""
    train_labels = labels.where(col("quality").isin(0, 1) & ~is_held_out())
    doc_labels = train_labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("int")).alias("label")
    )
    sizes = (
        select_texts(documents)
        .groupBy("doc_id")
        .agg(F.max(octet_length("text")).alias("size"))
    )
    order = [xxhash64("doc_id"), "doc_id"]
    eligible = sizes.where(col("size") <= max_bytes // _MIN_EXAMPLES).join(
        doc_labels, "doc_id"
    )
    limited = eligible.orderBy(*order).limit(max_examples)
    sampled = limited.withColumn(
        "total", F.sum("size").over(Window.orderBy(*order))
    ).where(col("total") <= max_bytes)
    examples = select_texts(documents).join(
        broadcast(sampled.select("doc_id", "label")), "doc_id"
    )
    return deduplicate_by_id(examples.select("*", version())).drop("version")


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the sample in input order and yield the model as one row of logits per class."""
    rows = (row for chunk in split_text_batches(batches) for row in chunk.to_pylist())
    model = subwords.train((row["text"].encode(), row["label"]) for row in rows)
    yield pa.record_batch(
        {"logits": [logits.tobytes() for logits in model.feature_logits]}
    )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 16 << 20,
) -> subwords.SubwordModel:
    """Train a classifier to predict ``labels.quality`` from text alone, excluding the holdout set.

    The sample is limited to ``max_examples`` untruncated texts and ``max_bytes`` in total, so one task can train on it.
    Texts larger than 1/16 of ``max_bytes`` are excluded from training but scored as usual.
    Labels other than 0 and 1, or with no matching document, are ignored. Conflicting labels resolve to 0.
    """
    sample = (
        _sample_training_data(documents, labels, max_examples, max_bytes)
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    class_rows = sample.mapInArrow(_train, "logits binary").collect()
    return subwords.SubwordModel(
        np.stack([np.frombuffer(row.logits, np.float32) for row in class_rows])
    )


def _score(documents: DataFrame, model: subwords.SubwordModel) -> Column:
    logits = documents.sparkSession.sparkContext.broadcast(model.feature_logits)

    @arrow_udf("double")
    def score_batch(batch: pa.Array) -> pa.Array:
        probs = (
            subwords.predict_probabilities(text.as_py(), logits.value)
            for text in batch.cast(pa.large_binary())
        )
        return pa.array([positive_prob for _, positive_prob in probs], pa.float64())

    return score_batch(text_or_empty())


def score_documents(documents: DataFrame, model: subwords.SubwordModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each input row.

    Identical texts get the same score, and empty texts are scored too. A model trained on no labels always returns 0.5.

    Texts are not truncated, and null text is treated as empty. Rows with a null ID are dropped, extra columns are
    ignored regardless of name, and empty input produces no rows.
    """
    return select_texts(limit_arrow_batch_size(documents)).select(
        "doc_id", _score(documents, model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: subwords.SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
    valid_docs = limit_arrow_batch_size(documents).where(col("doc_id").isNotNull())
    return valid_docs.where(_score(documents, model) >= threshold)
