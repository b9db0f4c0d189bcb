import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blockwait.llm.line_dedup import remove_duplicate_lines
from blockwait.llm.neighbourhoods import iter_variant_hashes, is_within_edit_distance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    generate_text,
    make_documents_df,
    split_words,
)

SHORT_STRINGS = st.text("ab\0é😀", min_size=1, max_size=6)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force(texts, max_edits, min_chars):
    seen_lines, results = set(), {}
    for doc_id, text in enumerate(texts):
        lines, removed_indices, near_duplicate_count = (text or "").split("\n"), [], 0
        for index, line in enumerate(lines):
            eligible_lines = (
                seen for seen in seen_lines if min(len(seen), len(line)) >= min_chars
            )
            candidates = (
                seen
                for seen in eligible_lines
                if abs(len(seen) - len(line)) <= max_edits
            )
            if split_words(line):
                if line in seen_lines or any(
                    edit_distance(seen, line) <= max_edits for seen in candidates
                ):
                    removed_indices.append(index)
                    near_duplicate_count += line not in seen_lines
                seen_lines.add(line)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id] = (
            doc_id,
            deduplicated_text,
            len(lines),
            removed_indices,
            near_duplicate_count,
        )
    return results


def add_typos(rng, line):
    for _ in range(rng.randint(0, 3)):
        index = rng.randint(0, len(line))
        line = (
            line[:index]
            + rng.choice(["", "x", "é", "😀"])
            + line[index + rng.randint(0, 1) :]
        )
    return line


@given(SHORT_STRINGS, SHORT_STRINGS, st.integers(1, 3))
def test_strings_within_edit_distance_match_and_share_variant_hash(
    left, right, max_edits
):
    is_match = edit_distance(left, right) <= max_edits
    assert is_within_edit_distance(left, right, max_edits) == is_match
    ((line_ids, hashes),) = iter_variant_hashes(
        [(0, left), (1, right)], max_edits, 10**6
    )
    variants = (
        itertools.combinations(left, max(0, len(left) - deletions))
        for deletions in range(max_edits + 1)
    )
    assert len(set(hashes[line_ids == 0])) == len(set(itertools.chain(*variants)))
    assert not is_match or set(hashes[line_ids == 0]) & set(hashes[line_ids == 1])


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removals_match_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    base_lines = [generate_text(rng, rng.randint(1, 5)) for _ in range(25)]
    texts = [
        "\n".join(add_typos(rng, rng.choice(base_lines)) for _ in range(5))
        for _ in range(60)
    ]
    texts += [
        f"the same footer\n\n \nposted on day {rng.randrange(3000)}" for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, "a swapped pair: xy", "a swapped pair: yx"]
    rng.shuffle(texts)
    result_df = remove_duplicate_lines(
        make_corpus_df(spark, texts), max_edits, min_chars=8
    )
    assert collect_by_id(result_df) == brute_force(texts, max_edits, 8)


def test_very_long_lines_and_texts(spark):
    line = generate_text(random.Random(1), 100_000).replace("\n", " ")
    texts = [line, line[:-1] + "#", "#" + line + "#", "again\n" * 50_000]
    rows_by_id = collect_by_id(remove_duplicate_lines(make_corpus_df(spark, texts)))
    assert [rows_by_id[doc_id].text for doc_id in range(4)] == [
        line,
        "",
        texts[2],
        "again\n",
    ]


def test_identical_rows_are_not_deduplicated_against_each_other(spark):
    line = "a line that is long enough to have near copies"
    rows = remove_duplicate_lines(
        make_documents_df(spark, [(1, line), (2, f"{line}!\nrest")] * 2)
    ).collect()
    assert (
        sorted((row.doc_id, row.text) for row in rows)
        == [(1, line)] * 2 + [(2, "rest")] * 2
    )
