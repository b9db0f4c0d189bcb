import itertools
import random
import re

import numpy as np
import pytest

from blockwait.llm import near_dedup
from blockwait.llm.minhash import Similarity
from blockwait.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    generate_text,
    perturb_words,
    make_documents_df,
    split_words,
)


def brute_force(texts, shingle_size, percent):
    shingle_sets = []
    for text in texts:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(bool(words), len(words) - shingle_size + 1))
            }
        )
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    corpus = [
        *EDGE_CASE_TEXTS,
        "X",
        "TWO\twords",
        "É a b",
        "é a b",
        long_text,
        perturb_words(rng, long_text, 20),
        *[base_text] * 20,
    ]
    corpus += [
        perturb_words(rng, base_text, rng.choice([1, 1, 2, 3, 5, 8])) for _ in range(80)
    ]
    corpus += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 25))}" for _ in range(60)
    ]
    corpus += itertools.accumulate(
        range(25),
        lambda text, _: perturb_words(rng, text, 2),
        initial=generate_text(rng, 120),
    )
    # The first two texts have exactly 85% Jaccard similarity on three-word shingles; the third is below that with both.
    corpus += [
        " ".join(f"w{index}" for index in span)
        for span in (range(102), range(87), range(16, 102))
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, texts, size, percent):
    result_df = find_near_duplicates(
        make_corpus_df(spark, texts), Similarity(size, percent)
    )
    assert collect_by_id(result_df) == brute_force(texts, size, percent)


def test_finds_all_matches_when_buckets_span_multiple_tiles(spark, as_if_large, texts):
    result_df = find_near_duplicates(
        make_corpus_df(spark, texts), Similarity(3, 85), slice_shingles=800
    )
    assert collect_by_id(result_df) == brute_force(texts, 3, 85)


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    template = generate_text(rng, 100)
    pages = [f"{template} {generate_text(rng, rng.randint(6, 30))}" for _ in range(600)]
    pages += [perturb_words(rng, page, 1) for page in pages[:40]]
    tile_row_counts = []
    original_stray_tiles = near_dedup._stray_tiles

    def spy_stray_tiles(members, slice_shingles):
        tiles = original_stray_tiles(members, slice_shingles)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_dedup, "_stray_tiles", spy_stray_tiles)
    expected = brute_force(pages, 3, 85)
    assert (
        collect_by_id(
            find_near_duplicates(
                make_corpus_df(spark, pages), Similarity(3, 85), slice_shingles=2000
            )
        )
        == expected
    )
    assert 100 < sum(is_kept for *_, is_kept in expected.values()) < 550
    assert sum(tile_row_counts) < 2 * len(pages)


def test_bayesian_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = Similarity(1, 85)

    def passes_filter(trial, overlap):
        spans = (range(200), range(overlap))
        sketches = (
            similarity.sketch(b" ".join(b"%d-%d" % (trial, word) for word in span))
            for span in spans
        )
        signatures = np.array([list(sketch[2]) for sketch in sketches], np.uint8)
        return len(similarity.survivors(signatures[0], signatures, np.array([1])))

    assert sum(passes_filter(trial, 170) for trial in range(2000)) == 2000
    assert sum(passes_filter(trial, 110) for trial in range(200)) == 0


def test_deduplicates_by_doc_id_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 200)
    documents = make_documents_df(
        spark, [(7, text), (7, text), (9, text + " more"), (-1, None), (-2, None)]
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(collect_by_id(deduplicated_df)) == [-2, -1, 7]
