"""Quality filter for text whose compression ratio is too low or too high for prose.

Repeated words and lines compress to almost nothing, while keys, encoded files and noise barely compress. The
expected ratio depends on text length, since a compressor needs enough input to find repeated patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, octet_length, xxhash64

from keepline.llm.arrays import lengths_to_offsets, row_sums
from keepline.llm.repetition import REPETITION_METRICS, count_repetition
from keepline.llm.texts import as_bytes, map_text_batches


class CompressionBand(NamedTuple):
    """The accepted range of compression ratios (compressed / original size) for a text of ``n_bytes``."""

    n_bytes: float
    lowest: float
    highest: float


# Prose has a ratio near 0.7 at 256 bytes, 0.5 at 1 KB and 0.35 at 64 KB; Base64 never falls below 0.75.
PROSE_BANDS = (
    CompressionBand(1, 0.0, 20.0),
    CompressionBand(64, 0.45, 1.3),
    CompressionBand(256, 0.35, 0.94),
    CompressionBand(512, 0.3, 0.83),
    CompressionBand(1024, 0.25, 0.77),
    CompressionBand(4096, 0.2, 0.7),
    CompressionBand(65536, 0.14, 0.62),
    CompressionBand(1 << 20, 0.1, 0.6),
)

# The fitting histogram buckets log2(length) in steps of 0.5, up to Spark's maximum length, and ratios in steps of 0.001.
_STEPS_PER_OCTAVE = 2
_N_STEPS = 64
_RATIO_BINS = 1000
_MIN_MARGIN = 0.1
_TREND_WINDOW_STEPS = 7

_METRICS_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in (
            *REPETITION_METRICS,
            "n_chunks",
            "n_repetitive_chunks",
            "n_incompressible_chunks",
        )
    ]
    + [("compression_ratio", pa.float64()), ("rejected_as", pa.string())]
)


@dataclass(frozen=True)
class CompressionRules:
    """Compression ratio limits, interpolated over log length between ``bands`` and constant outside their range.

    Per-chunk checks catch texts where junk and prose average out to a normal ratio. Full chunks of ``chunk_bytes``
    are taken from the start and the last is aligned with the end, so they cover every byte and share the same limits.
    """

    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    level: int = 3

    def measure(self, texts: pa.Array) -> pa.StructArray:
        encoded = as_bytes(texts)
        chunked = [self._chunks(text) for text in encoded]
        n_chunks = np.array([len(chunks) for chunks in chunked])
        ratio, too_low, too_high = self._place(encoded)
        _, *outlier_masks = self._place(
            [chunk for chunks in chunked for chunk in chunks]
        )
        n_low, n_high = (
            row_sums(mask, lengths_to_offsets(n_chunks)) for mask in outlier_masks
        )

        too_many_bad_chunks = n_low + n_high > self.max_bad_chunk_share * n_chunks
        reason = np.select(
            [
                np.isnan(ratio),
                too_low,
                too_high,
                too_many_bad_chunks & (n_low >= n_high),
                too_many_bad_chunks,
            ],
            [
                "empty",
                "repetitive",
                "incompressible",
                "repetitive chunks",
                "incompressible chunks",
            ],
            None,
        )
        columns = count_repetition(texts) | {
            "n_chunks": n_chunks,
            "n_repetitive_chunks": n_low,
            "n_incompressible_chunks": n_high,
            "compression_ratio": ratio,
            "rejected_as": reason,
        }
        arrays = [
            pa.array(columns[field.name], field.type, from_pandas=True)
            for field in _METRICS_TYPE
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(_METRICS_TYPE))

    def limits(self, lengths: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for each text length."""
        n_bytes, *band_limits = np.array(sorted(self.bands)).T
        return tuple(
            np.interp(np.log(lengths), np.log(n_bytes), limits)
            for limits in band_limits
        )

    def accepted_ratios(self, texts: pa.Array) -> pa.Array:
        """Return each text's overall compression ratio if it is within its band, otherwise null."""
        ratios, too_low, too_high = self._place(as_bytes(texts))
        return pa.array(ratios, mask=np.isnan(ratios) | too_low | too_high)

    def _chunks(self, text: bytes) -> list[bytes]:
        last_start = len(text) - self.chunk_bytes
        starts = (
            [*range(0, last_start, self.chunk_bytes), last_start]
            if last_start >= 0
            else []
        )
        return [text[start : start + self.chunk_bytes] for start in starts]

    def _place(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's compression ratio (NaN if empty) and whether it is below or above its length's band."""
        compress = zstandard.ZstdCompressor(
            self.level, write_content_size=False
        ).compress
        ratios = np.array(
            [len(compress(text)) / len(text) if text else np.nan for text in texts]
        )
        lower, upper = self.limits([max(len(text), 1) for text in texts])
        return ratios, ratios < lower, ratios > upper


def fit_rules(
    documents_df: DataFrame,
    rules: CompressionRules = CompressionRules(),
    iqr_multiplier: float = 2.0,
    min_texts: int = 50,
) -> CompressionRules:
    """Return ``rules`` with the lower limits raised to fit this corpus, so that milder repetition is also caught.

    Each distinct text that ``rules`` accepts is counted once in a fixed-size histogram. Each length bucket gets an
    outlier fence ``iqr_multiplier`` interquartile ranges below the lower quartile, and at least 10% below the median.
    The spread is pooled over the nearest buckets totalling ``min_texts`` texts, or over all buckets if there are fewer
    texts. The limits follow the trend of the fences, including across sparse or empty buckets. Lengths too short to
    compress are uninformative and ignored; if no others remain, the limits are unchanged.
    """
    length_bucket = F.round(_STEPS_PER_OCTAVE * log2(octet_length("text"))).cast("int")
    ratio_bin = floor(
        map_text_batches(rules.accepted_ratios, "text", pa.float64()) * _RATIO_BINS
    )
    distinct_df = documents_df.select(
        length_bucket.alias("step"), ratio_bin.alias("bin"), xxhash64("text")
    ).distinct()
    histogram = distinct_df.groupBy("step", "bin").count().collect()
    buckets, bins, counts = (
        np.array(sorted(row for row in histogram if row.bin is not None), int)
        .reshape(-1, 3)
        .T
    )

    lengths = 2 ** (np.arange(_N_STEPS) / _STEPS_PER_OCTAVE)
    lower, upper = rules.limits(lengths)
    if fences := _compute_outlier_fences(
        buckets, (bins + 0.5) / _RATIO_BINS, counts, iqr_multiplier, min_texts
    ):
        lower = np.maximum(lower, _fit_trend_limits(fences, lengths, lower))
    return replace(
        rules,
        bands=[
            CompressionBand(*band)
            for band in np.column_stack([lengths, lower, upper]).tolist()
        ],
    )


def _weighted_quartiles(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.quantile(values, [0.25, 0.5, 0.75], weights=counts, method="inverted_cdf")


def _compute_outlier_fences(
    buckets: np.ndarray,
    ratios: np.ndarray,
    counts: np.ndarray,
    iqr_multiplier: float,
    min_texts: int,
) -> dict[int, float]:
    """Return the lower fence of each length bucket with a median ratio below 1, pooling median-normalised ratios."""
    medians = np.ones(_N_STEPS)
    for bucket in np.unique(buckets):
        medians[bucket] = _weighted_quartiles(
            ratios[buckets == bucket], counts[buckets == bucket]
        )[1]
    buckets, normalised, counts = (
        column[medians[buckets] < 1]
        for column in (buckets, ratios / medians[buckets], counts)
    )

    fences = {}
    for bucket in np.unique(buckets):
        distances = np.abs(buckets - bucket)
        in_pool = distances <= np.searchsorted(
            np.cumsum(np.bincount(distances, counts)), min_texts
        )
        q1, _, q3 = _weighted_quartiles(normalised[in_pool], counts[in_pool])
        fences[bucket] = medians[bucket] * min(
            q1 - iqr_multiplier * (q3 - q1), 1 - _MIN_MARGIN
        )
    return fences


def _fit_trend_limits(
    fences: dict[int, float], lengths: np.ndarray, base_limits: np.ndarray
) -> np.ndarray:
    """Fit a limit for each of ``lengths`` by repeated-median regression on the nearest ``fences``.

    The compression ratio of prose is nearly linear in 1 / sqrt(length). Buckets are weighted equally, so a large
    number of near-duplicates can't determine the limit even for their own length. The last buckets have neighbours
    on one side only, so from there on the limits decrease at least as fast as ``base_limits``.
    """
    buckets = np.array(list(fences))
    values = np.array(list(fences.values()))
    inv_sqrt_lengths = lengths**-0.5
    limits = np.empty(len(lengths))
    for bucket in range(len(lengths)):
        window = np.argsort(np.abs(buckets - bucket), kind="stable")[
            :_TREND_WINDOW_STEPS
        ]
        x, y, slope = inv_sqrt_lengths[buckets[window]], values[window], 0.0
        if len(window) > 1:
            slopes = [
                np.median((y - yi)[x != xi] / (x - xi)[x != xi])
                for xi, yi in zip(x, y, strict=True)
            ]
            slope = max(np.median(slopes), 0.0)
        limits[bucket] = (
            np.median(y - slope * x) + slope * inv_sqrt_lengths[max(bucket, buckets[0])]
        )
    tail_start = int(np.median(buckets[-_TREND_WINDOW_STEPS:]))
    if base_limits[tail_start]:
        limits[tail_start:] = np.minimum(
            limits[tail_start:],
            limits[tail_start] * base_limits[tail_start:] / base_limits[tail_start],
        )
    return limits


def add_compression_verdict(
    documents_df: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add the rejection reason and supporting metrics for each row's ``text``, in one pass and without a shuffle.

    ``rejected_as`` is null for a text within its bands and otherwise holds the reason. A null or empty text
    is rejected as ``empty`` and has a null ``compression_ratio``. Metrics also include the chunk counts, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines equal to an earlier
    one) and ``n_repeat_words`` (words in 5-grams that occur more than once). Existing columns with these names
    are overwritten, others are preserved, and duplicate rows get the same result.
    """
    metrics = map_text_batches(rules.measure, "text", _METRICS_TYPE)
    return documents_df.withColumns(
        {field.name: metrics[field.name] for field in _METRICS_TYPE}
    )
