import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from blockwait.llm.mixing import round_robin_weights, named_weights, plan_mix
from blockwait.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from blockwait.session import overriding
from tests.llm.corpora import collect_by_id, make_documents_df, split_words


def make_quotas_df(spark, quotas):
    return spark.createDataFrame(list(quotas.items()), "source_key string, blocks long")


def test_samples_follow_hypergeometric_distribution(spark):
    sample = sample_hypergeometric(lit(30), lit(12), lit(22), col("id"))
    counts = dict(spark.range(20_000).groupBy(sample).count().collect())
    assert set(counts) <= set(range(4, 13))
    for outcome, count in counts.items():
        expected = (
            20_000
            * math.comb(12, outcome)
            * math.comb(18, 22 - outcome)
            / math.comb(30, 22)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample = sample_hypergeometric(
        lit(4 * 10**9), lit(10**6), lit(2 * 10**9), col("id")
    )
    mean, stddev = (
        spark.range(100).select(sample.alias("k")).agg(avg("k"), F.stddev("k")).first()
    )
    assert (mean, stddev) == (
        pytest.approx(500_000, abs=200),
        pytest.approx(500, rel=0.25),
    )


@pytest.mark.parametrize(
    "sources, shards, trees", [(4, 1, 1), (4, 7, 1), (4, 300, 1), (300, 5, 2)]
)
def test_shards_get_disjoint_blocks_that_fill_every_quota(
    spark, sources, shards, trees
):
    quotas = {f"s{index}": [500, 0, 1, 37][index % 4] for index in range(sources)}
    blocks_by_source = defaultdict(list)
    shard_sizes = Counter(dict.fromkeys(range(shards), 0))
    for row in assign_blocks_to_shards(
        make_quotas_df(spark, quotas), shards, seed=1
    ).collect():
        blocks_by_source[row.source_key] += range(
            row.first_block, row.first_block + row.blocks
        )
        shard_sizes[row.shard] += row.blocks
    assert all(
        sorted(blocks_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= trees
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {"B": 30, "a": 400, "é": 100, "～": 200, "😀": 20, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    generated_rows = [
        (doc_id, "w\t" * rng.randint(0, 40), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*generated_rows, (-1, None, None, "a"), (-2, "", None, "wordless")]


def test_sources_meet_target_word_counts(spark, as_if_large, rows):
    documents = make_documents_df(
        spark, [*rows, *rows[:50], (None, "no id", "en", "a")]
    )
    mix = plan_mix(
        documents,
        round_robin_weights([5, 2, 1]),
        volume=1.5,
        max_epochs=2,
        shards=6,
        block_words=64,
    )
    sizes = collect_by_id(mix.sizes)
    samples = mix.draws.collect()
    assert {key: row.size for key, row in sizes.items()} == {
        row[0]: len(split_words(row[1])) for row in rows
    }

    totals = Counter()
    for row in sizes.values():
        totals[row.source] += row.size
    weights = dict(
        zip(sorted(totals, key=lambda source: (source is None, source)), [5, 2, 1] * 3)
    )
    low, high = 0, totals.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(2 * totals[source], weights[source] * scale)
            for source in totals
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * totals.total()
            else (low, scale)
        )
    assert {row.source: row.target for row in sizes.values()} == pytest.approx(targets)
    assert {row.source: row.source_size for row in sizes.values()} == totals

    sample_counts = Counter(sample.doc_id for sample in samples)
    for source, target in targets.items():
        source_rows = [
            row for row in sizes.values() if row.source == source and row.size
        ]
        assert (
            abs(
                sum(row.size * sample_counts[row.doc_id] for row in source_rows)
                - target
            )
            <= 20
        )
        assert all(
            abs(sample_counts[row.doc_id] - target / totals[source]) < 1
            for row in source_rows
        )
    for shard in range(6):
        positions = sorted(
            sample.position for sample in samples if sample.shard == shard
        )
        assert positions == list(range(len(positions)))
        word_count = sum(
            sizes[sample.doc_id].size for sample in samples if sample.shard == shard
        )
        assert word_count == pytest.approx(totals.total() / 4, rel=0.06)

    mixed_df = mix.apply(documents)
    assert mixed_df.columns == documents.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == sample_counts


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_samples(seed):
        return sorted(
            plan_mix(
                make_documents_df(spark, rows),
                named_weights({"a": 1, None: 3}),
                0.2,
                seed=seed,
            ).draws.collect()
        )

    baseline = collect_samples(0)
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_samples(0) == baseline != collect_samples(1)
    assert {rows[sample.doc_id][3] for sample in baseline} == {"a", None}


def test_long_document_is_sampled_without_truncation(spark):
    mix = plan_mix(
        make_documents_df(spark, [(1, "word " * 300_000)]),
        round_robin_weights([1]),
        volume=5,
        max_epochs=2,
    )
    assert tuple(mix.sizes.first()) == (1, None, 300_000, 300_000, 600_000.0)
    assert sorted(sample.epoch for sample in mix.draws.collect()) == [0, 1]
