"""From raw documents to packed training sequences: filter, deduplicate twice, mix and pack.

Each stage takes a Spark session, the previous stage's output and the input data directory. All stages but the last
preserve the document schema. This module is part of ``blockwait.llm``.

Every stage reads text without truncation, treats null text as empty, drops rows with a null ``doc_id``, and returns
empty output for empty input. Extra columns pass through regardless of name, and null is a valid source. Duplicate rows
get the same classifier result, count as one document in the next three stages, and are packed individually.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from blockwait.llm import exact_dedup, near_dedup, quality_classifier
from blockwait.llm.corpus import read_documents, read_labels
from blockwait.llm.minhash import Similarity
from blockwait.llm.queries import standard_mix, standard_packing
from blockwait.session import build_session, resolve_work_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    model = quality_classifier.fit_classifier(docs, read_labels(spark, sf_dir))
    return quality_classifier.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% Jaccard threshold on five-word shingles."""
    return near_dedup.drop_near_duplicates(
        docs, Similarity(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the standard source mix. A document sampled twice produces two rows."""
    return standard_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their token IDs, into sequences of 2,048 tokens."""
    return standard_packing(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to Parquet for the next stage to read.

    Outputs go to ``work_dir``, which defaults to a new shared directory. Use a separate ``work_dir`` for each corpus,
    because a rerun in the same directory resumes after the last completed stage.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            staging_dir = output_dir.draft()
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.rename_to(output_dir / name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "work_dir",
        help="the folder for each stage's result; the pieces end up in packing/",
    )
    args = parser.parse_args()
    packed_df = run(build_session(), args.data, args.work_dir)
    packed_df.selectExpr(
        "count(*) as pieces",
        "sum(length) as tokens",
        "max(sequence_id) + 1 as sequences",
    ).show()


if __name__ == "__main__":
    main()
