"""Skew-tolerant window functions for groups of any size.

A Spark window processes each group in a single task. ``scan_groups`` first detects large groups by
sampling and range-partitions them into slices on their sort key. The window then runs per slice, and
state is carried between a group's slices through one summary row per slice. The result is exact
regardless of the slice boundaries. If no group is large, a plain window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from keepline.policy import SEED
from keepline.runtime import choose_split_count

_SAMPLES_PER_SLICE = 20
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into per-slice and cross-slice steps."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum of the non-null ``value``, including the current row."""
    return Scan(
        lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_window(window, -1)),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def group_sum(value: Column) -> Scan:
    """Return a scan for the sum of ``value`` over the whole group."""
    return Scan(
        lambda window: F.sum(value).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        lambda local, carry: coalesce(carry, local),
    )


def position() -> Scan:
    """Return a scan for the 1-based row number within the group."""
    return running_sum(lit(1))


def group_size() -> Scan:
    return group_sum(lit(1))


def running_max(value: Column) -> Scan:
    """Return a scan for the cumulative maximum of ``value``, including the current row and ignoring nulls."""
    return Scan(
        lambda window: F.max(value).over(_cumulative_window(window, 0)),
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_cumulative_window(window, -1)),
        greatest,
    )


def previous_row(*columns: str) -> Scan:
    """Return a scan for the previous row's ``columns`` as a struct; null for a group's first row."""
    row = struct(*columns)
    return Scan(
        lambda window: lag(row).over(window),
        lambda sort_key: max_by(row, sort_key),
        lambda summary, window: lag(summary).over(window),
        coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Return a scan for the next row's ``columns`` as a struct; null for a group's last row."""
    row = struct(*columns)
    return Scan(
        lambda window: lead(row).over(window),
        lambda sort_key: min_by(row, sort_key),
        lambda summary, window: lead(summary).over(window),
        coalesce,
    )


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    ``order_by`` must be unique within a group, since ties can't be split across slices. ``rows`` is
    read more than once, so pass a stored table or a checkpoint.
    """
    return scan_slices(
        slice_groups(rows, keys, order_by), keys, order_by, **scans
    ).drop("_slice")


def slice_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """If any group is large, add a ``_slice`` ID that follows the sort order in large groups and is null elsewhere.

    If ``rows`` is expensive to compute, pass a stored table with a similar distribution of group and
    sort keys as ``sample_from``.
    """
    source_df = rows if sample_from is None else sample_from
    n_rows = source_df.count()
    n_slices = choose_split_count(rows.sparkSession, n_rows)
    if n_slices == 1:
        return rows

    group_hash = xxhash64(lit(SEED), *keys)
    sort_key = struct(group_hash.alias("_group"), *order_by)
    boundaries_df = _sample_slice_boundaries(
        source_df.select(sort_key.alias("place")), n_rows, n_slices
    )
    boundaries_json, boundary_groups = boundaries_df.select(
        to_json("cuts", _MICROSECOND_FORMAT_OPTIONS), "cuts._group"
    ).first()
    if not boundary_groups:
        return rows
    # JSON can express a literal of any nested type, and Spark constant-folds the parsing.
    boundaries = from_json(
        lit(boundaries_json),
        boundaries_df.schema["cuts"].dataType,
        _MICROSECOND_FORMAT_OPTIONS,
    )
    return rows.withColumn(
        "_slice",
        when(
            group_hash.isin(set(boundary_groups)),
            _bisect_right(boundaries, len(boundary_groups), sort_key),
        ),
    )


def scan_slices(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Apply ``scans`` to the output of ``slice_groups``, as in ``scan_groups``. Consecutive calls share a shuffle."""
    if "_slice" not in sliced_df.columns:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return sliced_df.withColumns(
            {name: scan.within_slice(window) for name, scan in scans.items()}
        )

    summaries = (
        sliced_df.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            *(
                scan.slice_summary(struct(*order_by)).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_df = summaries.select(
        *(col(name).alias(f"_carried_{name}") for name in (*keys, "_slice")),
        *(
            scan.across_slices(col(name), cross_slice_window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    join_condition = [
        col(name).eqNullSafe(col(f"_carried_{name}")) for name in (*keys, "_slice")
    ]
    # Safe to broadcast: each boundary adds at most two slices, and ``choose_split_count`` limits the boundaries.
    return (
        sliced_df.withColumns(
            {name: scan.within_slice(slice_window) for name, scan in scans.items()}
        )
        .join(broadcast(carry_df), join_condition, "left")
        .select(
            *sliced_df.columns,
            *(
                scan.combine(col(name), col(f"_carried_{name}")).alias(name)
                for name, scan in scans.items()
            ),
        )
    )


def _sample_slice_boundaries(
    places: DataFrame, n_rows: int, n_slices: int
) -> DataFrame:
    """Return one row with the array ``cuts``: evenly spaced sampled sort keys that end a full slice of one group."""
    n_samples = min(n_rows, n_slices * _SAMPLES_PER_SLICE)
    step = n_samples // n_slices

    def is_slice_boundary(place: Column, index: Column) -> Column:
        return (index % step == 0) & (
            get("places", index - step)["_group"] == place["_group"]
        )

    sampled_df = places.sample(n_samples / n_rows, SEED).agg(
        sort_array(collect_list("place")).alias("places")
    )
    return sampled_df.select(F.filter("places", is_slice_boundary).alias("cuts"))


def _bisect_right(boundaries: Column, n_boundaries: int, place: Column) -> Column:
    """Count the sorted ``boundaries`` less than or equal to the sort key ``place``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride - 1) <= place, index + stride
        ).otherwise(index)

    return aggregate(
        lit([2**bit for bit in reversed(range(n_boundaries.bit_length()))]),
        lit(0),
        advance,
    )
