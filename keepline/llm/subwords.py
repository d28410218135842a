"""A fastText-style linear classifier over subword embeddings, in NumPy (Joulin et al., "Bag of Tricks", 2016).

A text is represented by the mean embedding of its words and their character n-grams, looked up by feature
hashing. Case and punctuation are preserved because they are strong signals of text quality.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepline.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from keepline.llm.texts import Words, to_code_points, hash_strings, iter_text_batches

# Reserved buckets: one for end of text, and one for any word that repeats the previous word.
_END, _REPEAT, _N_RESERVED = range(3)
_MAX_LOGIT_STEP = 2.0


@dataclass(frozen=True)
class SubwordSettings:
    """Classifier hyperparameters. Training runs for ``n_epochs``, or more if needed to reach ``min_steps`` updates."""

    n_buckets: int = 1 << 18
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    n_dimensions: int = 8
    n_epochs: int = 4
    min_steps: int = 8_000
    learning_rate: float = 4.0
    seed: int = 42


@dataclass(frozen=True)
class Features:
    """Hashed features stored as two ragged arrays: ``tokens`` per text and ``buckets`` per distinct token.

    A token is a word or the end-of-text marker. A word that repeats the previous word is replaced by a shared
    repeat token, because mean pooling cannot otherwise detect consecutive repeats.
    """

    tokens: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    token_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: SubwordSettings) -> "Features":
        words = Words.of(texts)
        tokens = np.insert(words.codes + _N_RESERVED, words.offsets[1:], _END)
        tokens[1:][(tokens[1:] == tokens[:-1]) & (tokens[1:] != _END)] = _REPEAT

        code_points, word_offsets = to_code_points(
            pc.binary_join_element_wise("<", words.distinct, ">", "")
        )
        n_remaining = word_offsets[1:][
            offsets_to_row_indices(word_offsets)
        ] - np.arange(len(code_points))
        # One row per character: the word hash if a word starts here, then each n-gram that starts here and fits the word.
        hashes = np.zeros((len(code_points), 1 + len(settings.gram_lengths)), np.uint64)
        is_valid = n_remaining[:, None] >= np.array(
            [len(code_points) + 1, *settings.gram_lengths]
        )
        hashes[word_offsets[:-1], 0], is_valid[word_offsets[:-1], 0] = (
            hash_strings(words.distinct),
            True,
        )
        for column, length in enumerate(settings.gram_lengths, start=1):
            hashes[:, column] = hash_columns(
                [np.roll(code_points, -shift) for shift in range(length)]
            )

        hashed_buckets = (
            hashes[is_valid] % np.uint64(settings.n_buckets - _N_RESERVED)
        ).astype(np.int32) + _N_RESERVED
        features_per_token = np.concatenate(
            [[1, 1], row_sums(is_valid.sum(axis=1), word_offsets)]
        )
        buckets = np.append(np.int32([_END, _REPEAT]), hashed_buckets)
        return cls(
            tokens,
            lengths_to_offsets(words.counts + 1),
            buckets,
            lengths_to_offsets(features_per_token),
        )

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` (one scalar per bucket) over each text's features."""
        sums = row_sums(
            row_sums(bucket_values[self.buckets], self.token_offsets)[self.tokens],
            self.text_offsets,
        )
        return sums / row_sums(
            np.diff(self.token_offsets)[self.tokens], self.text_offsets
        )

    def shares(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of one text and their relative frequencies."""
        tokens = self.tokens[
            self.text_offsets[text_index] : self.text_offsets[text_index + 1]
        ]
        starts = self.token_offsets[tokens]
        features = self.buckets[
            concat_ranges(starts, self.token_offsets[tokens + 1] - starts)
        ]
        buckets, counts = np.unique(features, return_counts=True)
        return buckets, (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class SubwordClassifier:
    """Linear classifier: ``embeddings`` holds a vector per bucket, and ``output`` maps a mean embedding to logits."""

    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        settings: SubwordSettings,
        n_classes: int = 2,
    ) -> "SubwordClassifier":
        """Train with per-example SGD on the softmax loss, decaying the learning rate linearly to 0.

        The bias is fixed from the class priors, so predictions fall back to them for text unlike any training example.
        """
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros((settings.n_buckets, settings.n_dimensions), np.float32)
        output_weights = rng.normal(0, 1, (settings.n_dimensions, n_classes)).astype(
            np.float32
        )
        bias = np.log(np.bincount(labels, minlength=n_classes) + 1).astype(np.float32)
        examples = []
        for batch in iter_text_batches(texts):
            examples += map(Features.of(batch, settings).shares, range(len(batch)))

        n_epochs = max(
            settings.n_epochs, math.ceil(settings.min_steps / max(len(labels), 1))
        )
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
        for step, example_index in enumerate(order):
            buckets, frequencies = examples[example_index]
            vectors = embeddings.take(buckets, axis=0)
            mean_embedding = frequencies @ vectors
            gradient = _softmax(mean_embedding @ output_weights + bias)
            gradient[labels[example_index]] -= 1
            # Cap the step size: short texts have a few heavily weighted features and would overshoot at the full rate.
            logit_sensitivity = (
                frequencies @ frequencies * np.square(output_weights).sum()
                + mean_embedding @ mean_embedding
            )
            gradient *= (1 - step / len(order)) * min(
                settings.learning_rate, _MAX_LOGIT_STEP / logit_sensitivity
            )
            embeddings[buckets] = vectors - np.outer(
                frequencies, output_weights @ gradient
            )
            output_weights -= np.outer(mean_embedding, gradient)
        return cls(settings, embeddings, output_weights, bias)

    def folded(self) -> "SubwordClassifier":
        """Return a smaller, equivalent model with the embeddings premultiplied by the output layer."""
        return SubwordClassifier(
            self.settings,
            self.embeddings @ self.output,
            np.eye(len(self.bias)),
            self.bias,
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the class probabilities for each text."""
        features = Features.of(texts, self.settings)
        mean_embeddings = np.column_stack(
            [features.mean(dimension) for dimension in self.embeddings.T]
        )
        return _softmax(mean_embeddings @ self.output + self.bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
