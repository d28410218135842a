"""A convolutional text classifier in numpy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

Filters of several widths are convolved over the word embeddings, followed by global max pooling. A single insult
in a long document therefore keeps its full activation, whereas mean pooling would dilute it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepline.llm.arrays import (
    batch_by_size,
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
)
from keepline.llm.tallies import Tallies
from keepline.llm.texts import (
    Words,
    byte_view,
    to_code_points,
    from_byte_view,
    hash_strings,
    iter_text_batches,
)

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)
# Non-ASCII quotation marks and other punctuation to trim from words.
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—\N{NO-BREAK SPACE}"
_WORDS_PER_STEP = 1 << 15
# How much an indicative feature raises the probability of label 1, and the threshold for significance
# among a million features.
_INDICATIVE_PRECISION = 0.6
_CONVINCING_LOG_RATIO = 16.0
_LOG_RATIO_SCALE = 4.0


@dataclass(frozen=True)
class ConvNetSettings:
    """Hyperparameters for ``ConvNet``.

    A word's vector is the sum of the hashed embeddings of the word and its stems. Stems are proper prefixes,
    so inflected forms share them. Only buckets that occur at least ``min_uses`` times in the training data
    are stored; all others map to the zero vector.
    """

    n_buckets: int = 1 << 30
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    min_uses: int = 2
    n_dimensions: int = 12
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 12
    n_epochs: int = 3
    min_steps: int = 150
    batch_size: int = 32
    learning_rate: float = 0.1
    embedding_rate: float = 1.0
    seed: int = 42


@dataclass
class ConvNet:
    """A binary CNN text classifier over hashed word embeddings.

    Row 0 of ``embeddings`` is the zero vector, and row ``i + 1`` corresponds to ``buckets[i]``.
    ``filters`` has shape (position, filter, dimension); narrower filters are zero-padded at the end.
    """

    settings: ConvNetSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, settings: ConvNetSettings
    ) -> "ConvNet":
        """Minimise log loss with mini-batch gradient descent. With no training data, all predictions are near 0."""
        rng = np.random.default_rng(settings.seed)
        buckets, bucket_scores = _find_indicative_buckets(texts, labels, settings)
        model = cls._initial(
            settings,
            buckets,
            bucket_scores,
            (labels.sum() + 0.01) / (len(labels) + 1),
            rng,
        )
        if not len(labels):
            return model

        embedding_ids, codes, lengths = model._encode_all(texts)
        starts = lengths_to_offsets(lengths)
        dense_params = (model.filters, model.filter_bias, model.weights, model.bias)
        squared_grad_sums = [np.full_like(param, 1e-3) for param in dense_params]
        for batch in _iter_minibatches(len(labels), settings, rng):
            inputs = embedding_ids[codes[concat_ranges(starts[batch], lengths[batch])]]
            *dense_grads, (active_ids, embedding_grads) = model.gradients(
                inputs, lengths_to_offsets(lengths[batch]), labels[batch]
            )
            for param, grad, squared_grad_sum in zip(
                dense_params, dense_grads, squared_grad_sums, strict=True
            ):
                squared_grad_sum += grad**2
                param -= settings.learning_rate * grad / np.sqrt(squared_grad_sum)
            # Plain SGD, unlike AdaGrad, keeps updates to rare words small, so the model can't overfit on them.
            np.subtract.at(
                model.embeddings, active_ids, settings.embedding_rate * embedding_grads
            )
        return model

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words, embedding_ids = self._encode(texts)
        vectors = np.vstack([self._vectors(embedding_ids), self.embeddings[:1]])
        codes, offsets = self._padded(words.codes, words.offsets, len(vectors) - 1)
        pooled = np.zeros((len(texts), len(self.weights)), np.float32)
        for start in range(0, offsets[-1], _WORDS_PER_STEP):
            end = min(start + _WORDS_PER_STEP, offsets[-1])
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            activations = self._responses(
                vectors[codes[start : end + len(self.filters) - 1]]
            )
            max_activations = np.maximum.reduceat(
                activations, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            np.maximum(
                pooled[text_slice],
                max_activations.T + self.filter_bias,
                out=pooled[text_slice],
            )
        return _sigmoid(
            (pooled.astype(np.float64) * self.weights).sum(axis=1) + self.bias
        )

    def gradients(
        self, embedding_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Compute gradients of the mean log loss for texts given as a ragged array of per-word embedding ids.

        Returns the gradients for ``filters``, ``filter_bias``, ``weights`` and ``bias``, followed by the
        sparse embedding gradient as a pair of (embedding ids, gradients).
        """
        embedding_ids, offsets = self._padded(embedding_ids, offsets, 0)
        n_positions, n_filters, _ = self.filters.shape
        argmax_starts = np.empty((len(labels), n_filters), np.int64)
        for text_slice in batch_by_size(np.diff(offsets), _WORDS_PER_STEP):
            start = offsets[text_slice.start]
            chunk = embedding_ids[start : offsets[text_slice.stop] + n_positions - 1]
            activations = self._responses(self._vectors(chunk))
            for i in range(text_slice.start, text_slice.stop):
                argmax_starts[i] = offsets[i] + activations[
                    :, offsets[i] - start : offsets[i + 1] - start
                ].argmax(1)

        # Gradients flow only through each filter's argmax window. Shape: (text, filter, position, feature).
        active_ids = embedding_ids[argmax_starts[:, :, None] + np.arange(n_positions)]
        windows = self.embeddings[active_ids].sum(axis=3)
        pooled = np.maximum(
            np.einsum("tfpd,pfd->tf", windows, self.filters) + self.filter_bias, 0
        )
        logit_grads = (
            (_sigmoid(pooled @ self.weights + self.bias) - labels) / len(labels)
        ).astype(pooled.dtype)
        activation_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        window_grads = np.einsum("tf,pfd->tfpd", activation_grads, self.filters)
        needs_update = (active_ids > 0) & window_grads.any(axis=3, keepdims=True)
        return (
            np.einsum("tf,tfpd->pfd", activation_grads, windows)
            * _build_filter_masks(self.settings),
            activation_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
            (active_ids[needs_update], window_grads[np.nonzero(needs_update)[:-1]]),
        )

    @classmethod
    def _initial(
        cls,
        settings: ConvNetSettings,
        buckets: np.ndarray,
        bucket_scores: np.ndarray,
        positive_rate: float,
        rng: np.random.Generator,
    ) -> "ConvNet":
        """Initialise weights randomly, giving indicative words large embeddings aligned with the filters.

        Max pooling backpropagates only to the argmax window. With purely random initialisation that window
        rarely contains the relevant word, and a few hundred examples would not be enough to find it.
        """
        masks = _build_filter_masks(settings)
        embeddings = rng.standard_normal(
            (len(buckets) + 1, settings.n_dimensions), np.float32
        )
        embeddings /= math.sqrt(settings.n_dimensions)
        embeddings[:, 0] = 1
        embeddings *= np.append(0, bucket_scores)[:, None]
        filters = rng.normal(0, 0.3, (*masks.shape[:2], settings.n_dimensions))
        filters[:, :, 0] = 0.5
        n_filters = masks.shape[1]
        odds = positive_rate / (1 - positive_rate)
        params = (
            embeddings,
            filters * masks,
            np.zeros(n_filters),
            np.full(n_filters, 0.1),
            np.log([odds]),
        )
        return cls(
            settings,
            buckets,
            *(param.astype(np.float32, copy=False) for param in params)
        )

    def _encode(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the words of ``texts`` and each distinct word's embedding ids (row indices in ``embeddings``)."""
        words, buckets = _hash_words(texts, self.settings)
        indices = np.searchsorted(self.buckets, buckets)
        return words, np.where(
            np.append(self.buckets, -1)[indices] == buckets, indices + 1, 0
        ).astype(np.int32)

    def _encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode in batches. Return the distinct words' embedding ids, each word's index in them, and text lengths."""
        embedding_ids, codes, lengths = [], [], []
        for words, batch_ids in map(self._encode, iter_text_batches(texts)):
            codes.append(words.codes + sum(map(len, embedding_ids)))
            embedding_ids.append(batch_ids)
            lengths.append(words.counts)
        return (
            np.concatenate(embedding_ids),
            np.concatenate(codes),
            np.concatenate(lengths),
        )

    def _vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(ids, axis=0) for ids in embedding_ids.T)

    def _padded(
        self, words: np.ndarray, offsets: np.ndarray, pad_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad before every text and after the last, so that no window spans two texts and no text is empty."""
        pad_width = len(self.filters)
        padded = np.insert(words, np.repeat(offsets, pad_width), pad_id, axis=0)
        return padded, offsets + pad_width * np.arange(len(offsets))

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve the filters over ``vectors`` and return activations of shape (filter, window start)."""
        n_windows = len(vectors) - len(self.filters) + 1
        activations = self.filters[0] @ vectors[:n_windows].T
        for position in range(1, len(self.filters)):
            activations += (
                self.filters[position] @ vectors[position : position + n_windows].T
            )
        return activations


def _hash_words(texts: pa.Array, settings: ConvNetSettings) -> tuple[Words, np.ndarray]:
    """Tokenise ``texts`` and hash each distinct word into buckets, ignoring case and punctuation.

    Each row of buckets has the word's own bucket, then one per stem length (0 if the word is too short).
    """
    data, offsets = byte_view(texts)
    words = Words.of(from_byte_view(_PUNCTUATION_TO_SPACE[data], offsets, pa.string()))
    normalised = pc.utf8_lower(pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION))
    code_points, starts = to_code_points(normalised)
    code_points = np.append(code_points, np.uint32(0))
    hashes = [hash_strings(normalised)]
    stem_hash = np.zeros(len(normalised), np.uint64)
    for length in range(1, max(settings.stem_lengths, default=0) + 1):
        has_stem = np.diff(starts) > length
        stem_hash = (
            hash_columns(
                [stem_hash, code_points[(starts[:-1] + length - 1) * has_stem]]
            )
            * has_stem
        )
        if length in settings.stem_lengths:
            hashes.append(stem_hash)
    return words, (np.column_stack(hashes) % np.uint64(settings.n_buckets)).view(
        np.int64
    )


def _find_indicative_buckets(
    texts: pa.Array, labels: np.ndarray, settings: ConvNetSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets seen at least ``min_uses`` times, each scored 0 to 1 by how strongly it indicates label 1.

    A word counts once per text that contains it. The score increases with the likelihood ratio between
    the bucket being indicative and it being independent of the label.
    """
    empty = np.empty(0, np.uint32)
    bucket_counts, remaining_labels = (
        Tallies([empty.astype(np.int64)], [empty, empty]),
        labels,
    )
    for batch in iter_text_batches(texts):
        words, buckets = _hash_words(batch, settings)
        pairs = np.sort(
            words.codes * np.int64(len(batch)) + offsets_to_row_indices(words.offsets)
        )
        word_ids, text_ids = np.divmod(pairs[run_starts(pairs)], len(batch))
        word_counts = (
            np.bincount(
                2 * word_ids + remaining_labels[text_ids], minlength=2 * len(buckets)
            )
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        counts_by_label = map(
            np.append, bucket_counts.counts, word_counts[np.nonzero(buckets)[0]].T
        )
        bucket_counts = Tallies(
            [np.append(bucket_counts.keys[0], buckets[buckets > 0])],
            list(counts_by_label),
        ).summed()
        remaining_labels = remaining_labels[len(batch) :]
    order = np.argsort(bucket_counts.keys[0])
    buckets, n_negative, n_positive = (
        column[order].astype(np.int64)
        for column in (*bucket_counts.keys, *bucket_counts.counts)
    )

    base_rate = (n_positive.sum() + 1) / (n_negative.sum() + n_positive.sum() + 2)
    indicative_rate = base_rate + (1 - base_rate) * _INDICATIVE_PRECISION
    log_ratio = n_positive * math.log(
        indicative_rate / base_rate
    ) + n_negative * math.log((1 - indicative_rate) / (1 - base_rate))
    is_frequent = n_negative + n_positive >= settings.min_uses
    return (
        buckets[is_frequent],
        _sigmoid((log_ratio - _CONVINCING_LOG_RATIO) / _LOG_RATIO_SCALE)[is_frequent],
    )


def _build_filter_masks(settings: ConvNetSettings) -> np.ndarray:
    """Return a mask of shape (position, filter, 1) that is 1 within each filter's width and 0 elsewhere."""
    widths = np.repeat(settings.filter_widths, settings.filters_per_width)
    return (np.arange(widths.max())[:, None] < widths)[:, :, None].astype(np.float32)


def _iter_minibatches(
    n_examples: int, settings: ConvNetSettings, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    steps_per_epoch = math.ceil(n_examples / settings.batch_size)
    for _ in range(
        max(settings.n_epochs, math.ceil(settings.min_steps / steps_per_epoch))
    ):
        yield from np.array_split(rng.permutation(n_examples), steps_per_epoch)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
