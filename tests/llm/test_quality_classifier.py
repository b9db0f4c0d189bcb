"""The low-quality texts in these tests are synthetic."""

import random
import zlib

import numpy as np
import pytest

from blockwait.llm import subwords
from blockwait.llm.quality_classifier import (
    _sample_training_data,
    drop_low_quality,
    fit_classifier,
    score_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    generate_text,
    make_documents_df,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: " ".join(text.split()[:1] * 80),
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    texts = (generate_text(rng, rng.randint(20, 200)) for _ in range(400))
    return [
        (rng.choice(TEXT_CORRUPTIONS)(text), 0) if rng.random() < 0.25 else (text, 1)
        for text in texts
    ]


@pytest.fixture(scope="module")
def documents(spark, examples):
    return make_corpus_df(spark, [text for text, _ in examples])


@pytest.fixture(scope="module")
def model(spark, examples, documents):
    return fit_classifier(
        documents, make_labels_df(spark, enumerate(label for _, label in examples))
    )


def test_classifies_held_out_documents_accurately(examples, documents, model):
    filtered_df = drop_low_quality(documents, model)
    retained_ids = set(collect_by_id(filtered_df))
    is_correct = [
        (doc_id in retained_ids) == label
        for doc_id, (_, label) in enumerate(examples)
        if is_held_out(doc_id)
    ]
    assert np.mean(is_correct) >= 0.98
    assert filtered_df.columns == documents.columns


def test_training_ignores_held_out_missing_and_duplicate_labels(
    spark, examples, documents, model
):
    flipped = [
        (doc_id, label ^ is_held_out(doc_id))
        for doc_id, (_, label) in enumerate(examples)
    ]
    labels = make_labels_df(
        spark, [*flipped, *flipped[:50], (0, None), (None, 1), (2, 7), (10**9, 0)]
    )
    retrained_model = fit_classifier(documents.union(documents), labels)
    assert np.array_equal(retrained_model.feature_logits, model.feature_logits)


def test_sample_respects_row_and_byte_limits_without_truncation(
    spark, examples, documents
):
    labels = make_labels_df(spark, enumerate(label for _, label in examples))
    assert _sample_training_data(documents, labels, 20, 1 << 20).count() == 20
    sample = _sample_training_data(documents, labels, 1000, 10_000).collect()
    assert 8_000 < sum(len(row["text"].encode()) for row in sample) <= 10_000
    assert all((row["text"], row["label"]) == examples[row["doc_id"]] for row in sample)


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    rng = random.Random(2)
    clean_prefix = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_prefix,
        f"{clean_prefix} {generate_text(rng, 200_000).upper()}",
    ]
    scores = [
        row.score
        for _, row in sorted(
            collect_by_id(score_documents(make_corpus_df(spark, texts), model)).items()
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[3] == scores[4]
        and scores[-2] > 0.5 > scores[-1]
    )


def test_scores_default_to_one_half_without_labels(spark):
    documents = make_documents_df(spark, [(1, "a"), (1, "a"), (2, None)])
    model = fit_classifier(documents, make_labels_df(spark, []))
    assert [row.score for row in score_documents(documents, model).collect()] == [
        0.5
    ] * 3


def test_features_include_unigrams_bigrams_and_character_ngrams():
    words = ["é", "to", "naïve"]
    ngram_count = sum(
        max(0, len(word) + 3 - size) for word in words for size in (2, 3, 4)
    )
    assert (
        sum(map(len, subwords.extract_features(" \n".join(words).encode())))
        == ngram_count + 3 + 2 + 1
    )
