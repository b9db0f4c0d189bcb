import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockwait.llm.suffix_dedup import remove_duplicate_substrings
from blockwait.llm.suffix_sort import SuffixSorter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    generate_text,
    perturb_words,
    make_documents_df,
)


def brute_force(texts, width):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = b"\1" * width
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            retained_bytes,
        )
    return results


def collect_results(df):
    return {
        key: (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for key, row in collect_by_id(df).items()
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a" * 9, b"ab" * 8, b"\0", b"\xff", b"b"]), min_size=40),
    st.integers(17, 30),
)
def test_suffix_sorter_sorts_each_bucket_and_flags_ties(parts, depth):
    data = b"".join(parts)
    starts = np.arange(len(data) - depth + 1)
    order, ties = SuffixSorter(np.frombuffer(data, np.uint8), depth).sort(
        starts, np.array([5, len(starts) - 5])
    )
    keys = [(start >= 5, data[start : start + depth]) for start in order]
    assert sorted(order) == list(starts)
    assert keys == sorted(keys)
    assert list(ties) == [
        False,
        *(previous == current for previous, current in zip(keys, keys[1:])),
    ]


@pytest.mark.parametrize("width, block_bytes", [(50, 1 << 20), (24, 1000)])
def test_substring_deduplication_matches_brute_force(spark, width, block_bytes):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    originals = [generate_text(rng, rng.randint(1, 300)) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *originals[:5],
        *(perturb_words(rng, passage, 2) for _ in range(10)),
    ]
    texts += [
        f"{generate_text(rng, 5)} {passage} {generate_text(rng, 5)} {passage}"
        for _ in range(60)
    ]
    texts += ["a" * length for length in (width - 1, width, width + 1, 999)] + [
        "ab " * 400,
        "b ab a" * 90,
    ]
    texts += ["".join(rng.choices(["x" * 11, "y"], k=50)) for _ in range(20)]
    rng.shuffle(texts)
    assert collect_results(
        remove_duplicate_substrings(make_corpus_df(spark, texts), width, block_bytes)
    ) == brute_force(texts, width)


def test_matches_respect_document_boundaries_and_use_byte_offsets(spark):
    passage = generate_text(random.Random(2), 40).encode("ascii", "ignore").decode()
    texts = [
        passage[:40],
        passage[40:80],
        passage[:80],
        "1" + passage[:49] + "2",
        "é" * 25 + "é",
        "x" + "é" * 25 + "è",
    ]
    results = collect_results(remove_duplicate_substrings(make_corpus_df(spark, texts)))
    assert [results[doc_id][1] for doc_id in range(6)] == [
        [],
        [],
        [],
        [],
        [],
        [(1, 52)],
    ]


def test_long_texts_are_processed_without_truncation(spark):
    rng = random.Random(3)
    suffix = generate_text(rng, 30)
    texts = [
        generate_text(rng, 40_000) + suffix,
        "word " * 60_000 + suffix,
        "word " * 30_000,
    ]
    assert collect_results(
        remove_duplicate_substrings(make_corpus_df(spark, texts))
    ) == brute_force(texts, 50)


def test_rows_with_same_doc_id_are_not_deduplicated_against_each_other(spark):
    text = generate_text(random.Random(4), 50)
    rows = remove_duplicate_substrings(
        make_documents_df(spark, [(-5, text), (-5, text), (2**62, text), (2**62, text)])
    ).collect()
    assert sorted((row.doc_id, bytes(row.kept)) for row in rows) == 2 * [
        (-5, text.encode())
    ] + 2 * [(2**62, b"")]


def test_texts_are_shuffled_once(spark, data_root):
    result = remove_duplicate_substrings(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
