"""Feature binning to pre-aggregate training rows for Spark ML tree models.

Tree learners choose a few candidate splits per feature before training and then use only each value's bin.
Rows with the same bins and label are therefore equivalent to one row (a cell) with their summed weight. The number
of cells plateaus as customers are added, so the hundreds of training passes can avoid scanning every customer.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    sequence,
    size,
    try_element_at,
    when,
)

from keepline.functions.draws import random_uniform_by_key
from keepline.learning.training_set import TrainingSet

# Spark ML samples this many rows to find candidate splits, regardless of the training set size.
_SPLIT_SAMPLE_ROWS = 10_000
# A marker with this expected count in the sample is missed less than once in ten million fits.
_MARKER_OCCURRENCES = 20
# Spark's trees infer the weight of a feature's zeros from a sample of its non-zero values, which is
# inaccurate when row weights are highly skewed. Inactive one-hot slots then need an epsilon instead of zero.
NEARLY_ZERO = 1e-9

# The (lower, upper) values around each split. The split threshold is their midpoint.
Edges = list[tuple[float, float]]
_BINARY_EDGES = [(0.0, 1.0)]


@dataclass(frozen=True)
class Bins:
    """Split ``edges`` by feature slot. Unlisted categorical slots have a single split between 0 and 1."""

    training: TrainingSet
    edges: dict[int, Edges]

    @classmethod
    def of(cls, training: TrainingSet, n_bins: int) -> "Bins":
        """Compute the bins that an estimator with ``maxBins=n_bins`` would use for the training set."""
        sample_df = training.rows.filter(
            random_uniform_by_key("cuts", "id", "copy_no")
            < _SPLIT_SAMPLE_ROWS / training.n_rows
        )
        weights_by_slot = defaultdict(Counter)
        total_weight = 0.0
        for features, weight in (
            training.with_features(sample_df).select("features", "weight").collect()
        ):
            total_weight += weight
            slots = (
                features.indices.tolist()
                if isinstance(features, SparseVector)
                else range(len(features))
            )
            for slot, value in zip(slots, features.values.tolist(), strict=True):
                weights_by_slot[slot][value] += weight

        edges = {}
        n_category_slots = sum(training.encoder.widths.values())
        for slot, value_weights in weights_by_slot.items():
            if (
                implicit_zero_weight := total_weight - value_weights.total()
            ) > 1e-9 * total_weight:
                value_weights[0.0] += implicit_zero_weight
            slot_edges = _equal_frequency_edges(value_weights, n_bins)
            if slot >= n_category_slots:
                edges[slot] = slot_edges
            elif slot_edges and slot_edges != _BINARY_EDGES:
                # Sparse vectors omit inactive slots, so zero needs its own bin.
                edges[slot] = sorted(
                    {(0.0, min(filter(None, value_weights))), *slot_edges}
                )
        return cls(training, edges)

    def cells(self) -> DataFrame:
        """Aggregate training rows that no split separates into cells of ``n_rows`` rows, each with weight ``weight``."""
        encoder = self.training.encoder
        numeric_edges = (
            self.edges.get(encoder.first_slots[name], []) for name in encoder.centres
        )
        binned = (
            _quantize(
                col("numbers")[index],
                _split_thresholds(edges),
                _bin_representatives(edges),
            )
            for index, edges in enumerate(numeric_edges)
        )
        gap = when(col("other_codes").isNotNull(), col("gap"))
        return self.training.rows.groupBy(
            "churn",
            "weight",
            "codes",
            "other_codes",
            gap.alias("gap"),
            array(*binned).alias("numbers"),
        ).agg(count("*").alias("n_rows"))

    def with_markers(self, cells: DataFrame) -> DataFrame:
        """Return ``features``, ``churn``, ``weight`` and ``n_rows`` for the cells, plus a few zero-weight marker rows.

        Each cell holds the lower edge of the next split, and the markers supply the upper edges. Trees split at the
        midpoint of adjacent values and break ties by taking the first split, so they recover the original thresholds.
        """
        markers = defaultdict(dict, {0: {}})
        for slot, edges in self.edges.items():
            for index, (_, upper) in enumerate(edges):
                markers[index][slot] = upper
        features_df = self._rows(cells)
        return features_df.union(self._weightless(markers.values(), features_df))

    def with_repeated_markers(self, cells: DataFrame, n_cells: int) -> DataFrame:
        """Like ``with_markers``, but for trees that find their splits from a sample.

        Markers cover both edges and are replicated enough to be sampled. The ``copy`` column distinguishes
        the replicas so that they are distributed across tasks.
        """
        markers = defaultdict(
            dict,
            off=dict.fromkeys(
                range(sum(self.training.encoder.widths.values())), NEARLY_ZERO
            ),
        )
        for slot, edges in self.edges.items():
            for index, edge in enumerate(chain.from_iterable(edges)):
                markers[index][slot] = edge or NEARLY_ZERO
        features_df = self._rows(cells)
        n_copies = math.ceil(_MARKER_OCCURRENCES * n_cells / _SPLIT_SAMPLE_ROWS)
        copy_id = explode(sequence(lit(1), lit(n_copies)))
        markers_df = self._weightless(markers.values(), features_df).withColumn(
            "copy", copy_id
        )
        return features_df.unionByName(markers_df, allowMissingColumns=True)

    def _rows(self, cells: DataFrame) -> DataFrame:
        return self.training.with_features(cells, self._slot_level).select(
            "features", "churn", "weight", "n_rows"
        )

    def _weightless(
        self, markers: Iterable[dict[int, float]], template_df: DataFrame
    ) -> DataFrame:
        zero_weight_rows = [
            (SparseVector(self.training.encoder.n_slots, values), 0, 0.0, 0)
            for values in markers
        ]
        spark = template_df.sparkSession
        return spark.createDataFrame(
            spark.sparkContext.parallelize(zero_weight_rows, 1), template_df.schema
        )

    def _slot_level(self, slot: Column, fraction: Column) -> Column:
        bin_specs = {
            key: [_split_thresholds(edges), _bin_representatives(edges)]
            for key, edges in {**self.edges, "other": _BINARY_EDGES}.items()
        }
        bins_by_slot = from_json(
            lit(json.dumps(bin_specs)), "map<string, array<array<double>>>"
        )
        slot_bins = coalesce(
            try_element_at(bins_by_slot, slot.cast("string")), bins_by_slot["other"]
        )
        return slot_bins[1][
            size(F.filter(slot_bins[0], lambda threshold: threshold < fraction))
        ]


def _equal_frequency_edges(weights: Counter, n_bins: int) -> Edges:
    """Return edges for bins of roughly equal weight, or one bin per value if there are at most ``n_bins`` values."""
    candidate_edges = list(pairwise(sorted(weights)))
    if len(candidate_edges) < n_bins:
        return candidate_edges
    edges, cumulative_weight = [], 0.0
    target = stride = weights.total() / n_bins
    for lower, upper in candidate_edges:
        cumulative_weight += weights[lower]
        if abs(cumulative_weight - target) < abs(
            cumulative_weight + weights[upper] - target
        ):
            edges.append((lower, upper))
            target += stride
    return edges


def _split_thresholds(edges: Edges) -> list[float]:
    return [(lower + upper) / 2 for lower, upper in edges]


def _bin_representatives(edges: Edges) -> list[float]:
    """Return the representative value of each bin."""
    return [*(lower for lower, _ in edges), edges[-1][1] if edges else 0.0]


def _quantize(value: Column, thresholds: list[float], levels: list[float]) -> Column:
    if not thresholds:
        return lit(levels[0])
    mid = len(thresholds) // 2
    left_branch = _quantize(value, thresholds[:mid], levels[: mid + 1])
    return when(value <= thresholds[mid], left_branch).otherwise(
        _quantize(value, thresholds[mid + 1 :], levels[mid + 1 :])
    )
