import random
from collections import defaultdict

import pytest

from blockwait.llm.exact_dedup import (
    _hash_duplicate_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    generate_text,
    make_documents_df,
    split_words,
)


@pytest.mark.parametrize("prefix_bytes", [1, 64])
def test_groups_match_brute_force(spark, as_if_large, prefix_bytes):
    long_text = generate_text(random.Random(1), 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a  b",
        " ab ",
        "a\u00a0b",
        "A b",
        "é é",
        "\x0bé\x0cé",
        long_text + "1",
        long_text + "2",
    ]
    texts += [long_text + " 1", *["the same"] * 40]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    expected = {
        doc_id: (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    }
    assert (
        collect_by_id(find_exact_duplicates(make_corpus_df(spark, texts), prefix_bytes))
        == expected
    )


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    texts = ["alone in its length", "abcd1", "abcd2", "zbcd1"]
    rows_by_id = collect_by_id(
        _hash_duplicate_candidates(make_corpus_df(spark, texts), prefix_bytes=4)
    )
    assert [rows_by_id[doc_id].digest is not None for doc_id in range(4)] == [
        False,
        True,
        True,
        False,
    ]


def test_deduplicates_by_doc_id_and_preserves_columns(spark):
    documents = make_documents_df(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (4, None), (None, "d")],
    )
    assert {
        key: row.group_size
        for key, row in collect_by_id(find_exact_duplicates(documents)).items()
    } == {1: 2, 2: 2, 3: 1, 4: 1}
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(collect_by_id(deduplicated_df)) == [1, 3, 4]
    assert set(deduplicated_df.collect()) <= set(documents.collect())
