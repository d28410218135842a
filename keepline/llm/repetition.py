"""Metrics for detecting low-quality text: symbols, duplicate lines and repeated word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepline.llm.arrays import (
    hash_columns,
    offsets_to_row_indices,
    row_sums,
    stable_argsort,
)
from keepline.llm.texts import Words, as_bytes

REPETITION_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


def count_repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``REPETITION_METRICS`` for each text. Words are split on ASCII whitespace and compared exactly."""
    words = Words.of(texts)
    encoded_texts = as_bytes(texts)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts]
        ),
        "n_dup_lines": np.array(
            [_count_repeated_lines(text) for text in encoded_texts]
        ),
        "n_repeat_words": row_sums(_repeated_window_mask(words), words.offsets),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    text_indices = offsets_to_row_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.offsets[text_indices + 1]
    )
    window_hashes = hash_columns(
        [
            text_indices[starts],
            *(words.codes[starts + shift] for shift in range(REPEAT_WINDOW)),
        ]
    )
    order = stable_argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(text_indices), bool)
    for shift in range(REPEAT_WINDOW):
        mask[repeated_starts + shift] = True
    return mask
