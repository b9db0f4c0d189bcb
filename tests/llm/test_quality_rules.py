"""The low-quality texts in these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockwait.llm.quality_rules import evaluate_quality, statistics_of
from blockwait.llm.robust_scatter import RobustScatter, chi_square_quantile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    generate_text,
    make_documents_df,
    split_words,
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(["a ", "b ", "\r\n", "Z7", *"É\n \x1c\u00a0#<😀"])).map(
        "".join
    )
)
def test_statistics_match_their_definitions(text):
    words, lines = split_words(text), text.split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    assert statistics_of(text.encode()) == (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        text.count("Z"),
        text.count("7"),
        sum(
            bool(split_words(line)) and line in lines[:index]
            for index, line in enumerate(lines)
        ),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


def test_chi_square_quantiles_match_reference_values():
    expected = {(0.95, 1): 3.841, (0.5, 2): 1.386, (0.975, 7): 16.013}
    assert {case: round(chi_square_quantile(*case), 3) for case in expected} == expected


def test_estimate_is_robust_to_one_third_outliers(spark, as_if_large):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    centers = {"near": [0, 0], "far": [100, -50]}
    points = np.concatenate(
        [
            rng.multivariate_normal([0, 0], covariance, 4000),
            rng.normal([4, -4], 0.7, (2000, 2)),
        ]
    )
    x, y = np.concatenate([points + center for center in centers.values()]).T.tolist()
    df = spark.createDataFrame(
        pa.table({"group": np.repeat(list(centers), 6000), "x": x, "y": y})
    )
    fits = RobustScatter(df, {"x": 0.01, "y": 0.01}).fits.collect()
    assert len(fits) == 2
    for fit in fits:
        covariance_factor = np.linalg.inv(np.reshape(fit.whitener, (2, 2))) * 0.01
        assert np.array(fit.center) * 0.01 == pytest.approx(
            centers[fit.group], abs=0.15
        )
        assert covariance_factor @ covariance_factor.T == pytest.approx(
            covariance, rel=0.2
        )


def test_quality_is_evaluated_per_language_and_source(spark):
    rng = random.Random(1)

    def make_clean_text():
        return generate_text(rng, rng.randint(60, 400))

    def make_uppercase_text():
        return make_clean_text().upper()

    def make_noisy_text():
        return make_clean_text().replace(" ", "### ")

    cases = [(make_clean_text(), "en", "news", True) for _ in range(90)] + [
        (make_uppercase_text(), "en", "telex", True) for _ in range(60)
    ]
    cases += [
        (make_text(), "en", "news", False)
        for make_text in (make_uppercase_text, make_noisy_text)
        for _ in range(10)
    ]
    cases += [
        (make_clean_text(), None, f"tiny{index}" if index else None, True)
        for index in range(60)
    ]
    cases += [
        (make_noisy_text(), None, None, False),
        (make_clean_text(), "en", "telex", False),
        (make_noisy_text(), "xx", "alone", True),
    ]
    cases += [(make_noisy_text(), "en", "news", False)] * 300
    cases += [
        (generate_text(rng, 20_000), "en", "news", True),
        ("so and so " * 40, "en", "news", False),
    ]
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)]
    results = (
        evaluate_quality(make_documents_df(spark, [*rows, rows[0]]))
        .select("doc_id", "kept")
        .collect()
    )
    assert sorted(map(tuple, results)) == [
        (0, True),
        *enumerate(case[3] for case in cases),
    ]


def test_falls_back_to_base_rules_when_no_fit_is_available(spark):
    unique_words = [f"w{index}" for index in range(50)]
    texts = [
        " ".join(words)
        for words in (
            unique_words,
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
            unique_words[1:],
        )
    ]
    results = collect_by_id(
        evaluate_quality(make_corpus_df(spark, [*texts, *EDGE_CASE_TEXTS]))
    )
    expected = [(False, True, None)] * 2 + [(True, False, None)] * (
        2 + len(EDGE_CASE_TEXTS)
    )
    assert [
        (row.base_failed, row.kept, row.distance) for _, row in sorted(results.items())
    ] == expected
