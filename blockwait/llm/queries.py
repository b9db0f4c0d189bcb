"""Corpus-level reports, one per operator. Each takes a Spark session and the directory containing the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from blockwait.llm import (
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    suffix_dedup,
)
from blockwait.llm.corpus import (
    deduplicate_by_id,
    read_documents,
    read_labels,
    select_texts,
    version,
)
from blockwait.llm.minhash import Similarity
from blockwait.llm.tokens import read_vocabulary


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings shared with earlier documents; report the amount removed and a hash of the rest."""
    return suffix_dedup.remove_duplicate_substrings(
        read_documents(spark, sf_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and which document is retained."""
    documents = read_documents(spark, sf_dir)
    digest = sha2(exact_dedup.remove_whitespace(col("text")), 256)
    digests = deduplicate_by_id(
        select_texts(documents).select("doc_id", version(), digest.alias("text_sha256"))
    )
    return exact_dedup.find_exact_duplicates(documents).join(
        digests.drop("version"), "doc_id"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report all PII spans in each document, with per-type counts and a hash of the unobfuscated spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return personal_data.find_personal_data(read_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, personal_data.PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix with round-robin source weights of 5, 2 and 1, a budget of 150% of the words, and at most 2 epochs."""
    return mixing.plan_mix(
        documents, mixing.round_robin_weights([5, 2, 1]), volume=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the word count sampled from each document in the standard mix, and each draw's ``shard:position``."""
    mix = standard_mix(read_documents(spark, sf_dir))
    positions = array_join(
        sort_array(collect_list(concat_ws(":", "shard", "position"))), ","
    )
    draws_by_doc = mix.draws.groupBy("doc_id").agg(
        count("*").alias("draws"), positions.alias("places")
    )
    joined = mix.sizes.join(draws_by_doc, "doc_id", "left").fillna(
        {"draws": 0, "places": ""}
    )
    n_sampled_words = col("size") * col("draws")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "places",
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's connected component at an 85% Jaccard similarity threshold on three-word shingles."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, sf_dir), Similarity(shingle_words=3, percent=85)
    )


def standard_packing(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences using the word-level vocabulary, and checksum each chunk's token ids."""
    chunks = packing.pack_documents(
        documents, read_vocabulary("word_bpe_49k.json", tokenizer_dir), 2048, end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the sequence and offset of each document chunk in the standard packing."""
    return standard_packing(read_documents(spark, sf_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and the outlier filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.evaluate_quality(read_documents(spark, sf_dir))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality classifier score and whether its label was held out from training."""
    documents = read_documents(spark, sf_dir)
    model = quality_classifier.fit_classifier(documents, read_labels(spark, sf_dir))
    return quality_classifier.score_documents(documents, model).select(
        "doc_id",
        quality_classifier.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line; report the remaining text and which lines were removed."""
    return line_dedup.remove_duplicate_lines(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "n_near",
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's shard and slot with 24 shards, and its shard after a 25th is added."""
    manifest = sharding.assign_shards(read_documents(spark, sf_dir), shards=24)
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
