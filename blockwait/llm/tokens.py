"""Encode texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blockwait.llm.batches import get_string_buffers

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each worker caches token ids by word until the cache reaches this size. Entries are never evicted.
_CACHE_BYTES = 40 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

# Uncached words are tokenized in batches of this size, delimited by a standalone control character.
_WORDS_PER_CALL = 512
_SEPARATOR = " \x01 "

# Per-word encoding is enabled if tokenizing this text whole and word by word produces the same ids.
_PROBE_TEXT = " It's  2024,\n\tnaïve - - words\r\nend. 1 2 "


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes texts as token ids, without adding special tokens, truncating or padding.

    If the tokenizer discards whitespace, each distinct word is tokenized only once, which is several times faster.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._whole([_PROBE_TEXT]) == [
            b"".join(self._whole(_PROBE_TEXT.split()))
        ]
        (self._separator,) = self._whole([_SEPARATOR])
        self._memo = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. For best throughput, pass several megabytes per call."""
        if not self._by_word:
            return [self._whole([text])[0] for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        data, word_offsets = get_string_buffers(self._ids_of(word_lists.flatten()))
        return [
            data[start:end].tobytes()
            for start, end in pairwise(word_offsets[word_lists.offsets.to_numpy()])
        ]

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the batch's distinct words and probe it with the larger cache to keep the table small.
        indices = pc.index_in(self._memo["word"], dict_encoded.dictionary)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(dict_encoded.dictionary)), cached_indices)
        new_words = dict_encoded.dictionary.take(new_indices)

        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._learn, batches), pa.binary()
        ).combine_chunks()
        if len(new_words) and self._memo.nbytes < _CACHE_BYTES:
            self._memo = pa.concat_tables(
                [self._memo, pa.table([new_words, new_ids], schema=_CACHE_SCHEMA)]
            )
        dictionary_order = np.argsort(np.concatenate([cached_indices, new_indices]))
        return (
            pa.concat_arrays([*cached_ids.chunks, new_ids])
            .take(dictionary_order)
            .take(dict_encoded.indices)
        )

    def _learn(self, new_words: pa.Array) -> pa.Array:
        words = new_words.to_pylist()
        (ids,) = self._whole([_SEPARATOR.join([*words, ""])])
        separator_positions = np.flatnonzero(
            np.isin(
                np.frombuffer(ids, ID_TYPE), np.frombuffer(self._separator, ID_TYPE)
            )
        )
        if len(self._separator) != ID_TYPE.itemsize or len(separator_positions) != len(
            words
        ):
            return pa.array(self._whole(words), pa.binary())
        offsets = ((np.append(-1, separator_positions) + 1) * ID_TYPE.itemsize).tolist()
        return pa.array(
            [ids[start : end - ID_TYPE.itemsize] for start, end in pairwise(offsets)],
            pa.binary(),
        )
