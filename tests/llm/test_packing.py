import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blockwait.llm.packing import (
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)
from blockwait.llm.tokens import ID_TYPE, Encoder, read_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_documents_df


def ids_in(data):
    return np.frombuffer(data, ID_TYPE).tolist()


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_patterns_match_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 32:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    packs = [
        pattern
        for pattern, count in shortest_pack_first(histogram, 32)
        for _ in range(count)
    ]
    assert Counter(length for pack in packs for length in pack) == histogram
    assert sorted(map(sum, packs)) == sorted(pack_sizes)


def test_pattern_count_is_bounded_for_large_histogram_counts():
    patterns = shortest_pack_first(
        {length: 10**12 // length for length in range(1, 257)}, 256
    )
    assert len(patterns) <= 2 * 256


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(read_vocabulary(name))
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    fragments = st.sampled_from(
        [*" \n\t\x01\x0b\x1c\x85\u00a0'sΣİ.1\u0301", "<|endoftext|>", "word"]
    )

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(ids_in, encoder.encode(pa.array(["skipped", *texts])[1:])))
            == expected
        )

    assert_token_ids_match()


def test_packed_sequences_preserve_all_document_tokens(spark, as_if_large):
    rng = random.Random(1)
    vocabulary = read_vocabulary("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        "a " * 127,
        "a " * 128,
        *["the same few words"] * 200,
    ]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (9, texts[9])]
    packed_df = pack_documents(
        make_documents_df(spark, [*rows, (None, "no id")]), vocabulary, capacity=128
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128).collect()
    }

    tokenizer = Tokenizer.from_str(vocabulary)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 128])
            for start in range(0, len(ids), 128)
        ]
    actual, lengths = [], defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(lengths[chunk.sequence_id])
        lengths[chunk.sequence_id].append(chunk.length)
        ids = ids_in(sequences[chunk.sequence_id].ids)[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids))
    assert sorted(actual) == sorted(expected)

    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        len(row.ids) == 4 * 128 and row.lengths == lengths[key]
        for key, row in sequences.items()
    )
    assert sum(chunk.length for chunk in chunks) > 0.97 * 128 * len(sequences)
