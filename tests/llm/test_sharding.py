import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from blockwait.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    make_documents_df,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_arbitrary_precision_reference(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 24, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    for key, *shards in df.select(
        "key", *(jump_hash(col("key"), count) for count in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, "é" * 1_000_000, *["the same"] * 4990]
    manifest = collect_by_id(assign_shards(make_corpus_df(spark, texts), 4))
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        assert (manifest[doc_id].size, manifest[doc_id].text_crc32) == (
            len(data) + 8,
            zlib.crc32(data),
        )
    for shard in range(4):
        slots = sorted(row.slot for row in manifest.values() if row.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) == pytest.approx(
            1250, rel=0.1
        )
    moved_counts = Counter(
        row.grown_shard for row in manifest.values() if row.grown_shard != row.shard
    )
    assert moved_counts == {4: pytest.approx(1000, rel=0.1)}


def test_written_shards_preserve_rows_and_match_manifest(spark, tmp_path):
    documents = make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)
    write_shards(documents, 3, str(tmp_path / "shards"))
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(shards_df.select("document.*").collect()) == Counter(
        documents.collect()
    )
    assignments = sorted(shards_df.select("shard", "slot", "document.doc_id").collect())
    assert assignments == sorted(
        assign_shards(documents, 3).select("shard", "slot", "doc_id").collect()
    )
    assert len({assignment[:2] for assignment in assignments}) == 2 * len(
        EDGE_CASE_TEXTS
    )
