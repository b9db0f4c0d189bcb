"""Supervised fastText-style subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its hashed words, word bigrams and character n-grams, which a softmax
layer then classifies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

HASH_BITS = 19
MAX_NGRAM_LENGTH = 4

# The last row of the embedding table. It occurs once per text, so it has more weight in shorter texts.
_END_OF_TEXT = 1 << HASH_BITS

# Replaces a word that equals the previous one, so consecutive repeats are recognized regardless of the word.
_REPEAT_MARKER = "\N{DITTO MARK}".encode()

# Number of words per batch when hashing character n-grams.
_WORD_BATCH_SIZE = 1 << 14


def _hash_to_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes * 0x9E3779B1) >> (32 - HASH_BITS)


def extract_features(text: bytes) -> Iterator[np.ndarray]:
    """Yield batches of feature indices for a UTF-8 text. Each character n-gram stays within one space-padded word."""
    words = [
        _REPEAT_MARKER if word == previous else word
        for previous, word in pairwise([b"", *text.split()])
    ]
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    yield np.append(_hash_to_index(word_hashes), _END_OF_TEXT)
    yield _hash_to_index(word_hashes[:-1] * 0x01000193 + word_hashes[1:])
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        padded = b" ".join([b"", *words[start : start + _WORD_BATCH_SIZE], b""])
        hashes = code_points = np.frombuffer(
            padded.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        is_word_char = code_points != ord(" ")
        is_valid_ngram = np.ones(len(code_points) - 1, bool)
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = hashes[:-1] * 0x01000193 + code_points[offset:]
            yield _hash_to_index(hashes[is_valid_ngram])
            is_valid_ngram = is_valid_ngram[:-1] & is_word_char[offset:-1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


def predict_probabilities(text: bytes, feature_logits: np.ndarray) -> np.ndarray:
    """Return the class probabilities for a text, given :attr:`SubwordModel.feature_logits`."""
    logit_sum = np.zeros(len(feature_logits))
    n_features = 0
    for indices in extract_features(text):
        logit_sum += feature_logits.take(indices, axis=1).sum(axis=1)
        n_features += len(indices)
    return _softmax(logit_sum / n_features)


@dataclass(frozen=True)
class SubwordModel:
    """Hashed feature embeddings projected through the output layer, with one row per class.

    The layer is linear, so averaging these logits is equivalent to classifying the mean embedding but uses less memory.
    """

    feature_logits: np.ndarray


def _count_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    indices, counts = np.unique(
        np.concatenate(list(extract_features(text)), dtype=np.int32), return_counts=True
    )
    return indices, counts.astype(np.min_scalar_type(counts.max()))


def train(
    examples: Iterable[tuple[bytes, int]],
    n_classes: int = 2,
    embedding_dim: int = 8,
    epochs: int = 5,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> SubwordModel:
    """Minimize cross-entropy with per-example SGD and a learning rate that decays linearly to zero.

    Each embedding update is divided by the squared norm of the text's feature weights, so the step size of its mean
    embedding doesn't depend on the number of features. With no examples, the model predicts uniform probabilities.
    """
    rng = np.random.default_rng(seed)
    samples = [(*_count_features(text), label) for text, label in examples]
    embeddings = np.zeros((_END_OF_TEXT + 1, embedding_dim), np.float32)
    output_weights = rng.normal(
        0, embedding_dim**-0.5, (n_classes, embedding_dim)
    ).astype(np.float32)
    order = np.concatenate([rng.permutation(len(samples)) for _ in range(epochs)])
    for sample_index, step_size in zip(
        order,
        np.linspace(learning_rate, 0, len(order), endpoint=False, dtype=np.float32),
    ):
        indices, counts, label = samples[sample_index]
        weights = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(indices, axis=0)
        mean_embedding = weights @ vectors
        error = _softmax(output_weights @ mean_embedding)
        error[label] -= 1
        embeddings[indices] = vectors - np.outer(
            weights * (step_size / (weights @ weights)), error @ output_weights
        )
        output_weights -= np.outer(
            error, mean_embedding * (step_size / (1 + mean_embedding @ mean_embedding))
        )
    return SubwordModel(output_weights @ embeddings.T)
