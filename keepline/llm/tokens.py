"""Batch tokenization using a Hugging Face ``tokenizers`` definition file."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from keepline.llm.arrays import lengths_to_offsets, concat_ranges
from keepline.llm.texts import byte_view, from_byte_view, iter_text_batches

_WORDS_PER_CALL = 200
_BYTES_PER_CALL = 1 << 18
_MAX_CACHE_BYTES = 12 << 20

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\r"))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = np.array([byte < 0x80 and chr(byte).isalpha() for byte in _BYTES])
# UTF-8 lead bytes for U+00C0 to U+07FF (accented Latin, Greek, Cyrillic, Hebrew, Arabic), a range with no whitespace.
_IS_VISIBLE_TWO_BYTE_LEAD = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)


class BatchTokenizer:
    """Batch tokenizer whose ids exactly match ``Tokenizer.encode`` without special tokens.

    Special-token strings in the input are encoded as plain text. Byte-level BPE never merges across word
    boundaries, so texts are split into words and their encodings are kept in a bounded cache, which is several
    times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, and each library thread would also keep its own cache for the worker's lifetime.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = _bytes_per_token(config)
        if self._token_bytes is not None:
            self._tokenizer.model = _without_cache(config["model"])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array ``(ids, offsets)``."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = byte_view(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_view(data, boundaries, pa.string()).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        starts = self._word_offsets[cache_indices]
        lengths = self._word_offsets[cache_indices + 1] - starts
        return (
            self._word_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids, self._word_offsets = np.empty(0, np.uint32), lengths_to_offsets(
            []
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            new_words = words.filter(is_cache_miss)
            ids, offsets = self._encode_words(new_words)
            cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_offsets = np.append(
                self._word_offsets, offsets[1:] + len(self._word_ids)
            )
            self._word_ids = np.append(self._word_ids, ids)
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_whole``, but concatenate words that BPE cannot merge, then split the ids by byte offset."""
        data, offsets = byte_view(words)
        is_chunk_boundary = ~_word_boundary_mask(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            from_byte_view(data, offsets[is_chunk_boundary], pa.string())
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for batch in iter_text_batches(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)``, true where byte-level pre-tokenization always splits."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = _IS_VISIBLE[data]
    is_letter = _IS_LETTER[data]
    is_space = _IS_SPACE[data]
    is_boundary[1:-1] = (
        is_visible[:-1] & is_space[1:]
        | is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    )
    is_boundary[2:-1] |= _IS_VISIBLE_TWO_BYTE_LEAD[data[:-2]] & is_space[2:]
    return is_boundary


def _without_cache(model_config: dict) -> BPE:
    """Rebuild the BPE model without the library's word cache, which is redundant once words are deduplicated."""
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model_config["merges"]
    ]
    return BPE(
        model_config["vocab"],
        merges,
        cache_capacity=0,
        ignore_merges=bool(model_config.get("ignore_merges")),
    )


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_config = config["model"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and model_config.get("type") == "BPE"
        and not any(
            model_config.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model_config["vocab"]) == len(_BYTES)
    )
    if not is_plain_bpe:
        return None
    n_bytes = np.zeros(max(model_config["vocab"].values()) + 1, np.int32)
    n_bytes[list(model_config["vocab"].values())] = [
        len(token) for token in model_config["vocab"]
    ]
    return n_bytes
