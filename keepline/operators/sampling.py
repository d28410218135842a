"""Deterministic sampling, train/test splits and class weights."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from keepline.functions.draws import random_int_by_key, random_uniform_by_key
from keepline.operators.ordered import group_size, position, scan_groups
from keepline.policy import HOLD_OUT_SHARE
from keepline.runtime import checkpoint

_N_BUCKETS = 1024


def sample(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sample each key independently with probability ``fraction``."""
    return df.filter(random_uniform_by_key("sample", key) < fraction)


def with_exact_sample_flag(df: DataFrame, key: str, n: int, salt: str) -> DataFrame:
    """Add ``drawn``, true for the ``n`` rows with the lowest per-key random values; ties are broken by key.

    Rows are counted in range buckets of the random value, and only the bucket containing the cutoff is ranked.
    ``df`` is read more than once, so pass a stored table or a checkpoint.
    """
    bucket = random_int_by_key(salt, _N_BUCKETS, key)
    cutoff_bucket = _N_BUCKETS
    n_remaining = n
    for bucket_id, size in sorted(df.groupBy(bucket).count().collect()):
        if size > n_remaining:
            cutoff_bucket = bucket_id
            break
        n_remaining -= size
    cutoff_df = checkpoint(
        df.filter(bucket == cutoff_bucket).withColumns(
            {"_lot": bucket, "_draw": random_uniform_by_key(salt, key)}
        )
    )
    ranked_df = scan_groups(cutoff_df, ["_lot"], ["_draw", key], _place=position())
    other_buckets_df = df.filter(bucket != cutoff_bucket).withColumn(
        "drawn", bucket < cutoff_bucket
    )
    return other_buckets_df.unionByName(
        ranked_df.select(*df.columns, (col("_place") <= n_remaining).alias("drawn"))
    )


def is_held_out(key: str = "customerid", fraction: float = HOLD_OUT_SHARE) -> Column:
    """Return whether a key is in the test set. The assignment is consistent across jobs and tables."""
    return random_uniform_by_key("hold-out", key) < fraction


def split(df: DataFrame, key: str = "customerid") -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and hold-out sets."""
    return df.filter(~is_held_out(key)), df.filter(is_held_out(key))


def stratified_hold_out(
    df: DataFrame, key: str, stratum_col: str, fraction: float = HOLD_OUT_SHARE
) -> DataFrame:
    """Add ``held_out``, true for exactly ``fraction`` of each stratum, rounded up."""
    randomized_df = df.withColumn("_draw", random_uniform_by_key("stratified", key))
    ranked_df = scan_groups(
        randomized_df, [stratum_col], ["_draw", key], _place=position(), _n=group_size()
    )
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    in_hold_out = (col("_place") - 1) * denominator < col("_n") * numerator
    return ranked_df.select(*df.columns, in_hold_out.alias("held_out"))


def grouped_hold_out(
    df: DataFrame, group: Column, fraction: float = HOLD_OUT_SHARE
) -> Column:
    """Return a predicate that holds out whole groups, covering approximately ``fraction`` of the rows.

    Groups are hashed into buckets, which are selected greedily if they fit within the target size. An
    oversized group therefore stays in the training set instead of dominating the test set.
    """
    bucket = random_int_by_key("grouped hold-out", _N_BUCKETS, group)
    bucket_sizes = sorted(df.groupBy(bucket).count().collect())
    n_remaining = round(fraction * sum(size for _, size in bucket_sizes))
    selected_buckets = []
    for bucket_id, size in bucket_sizes:
        if size <= n_remaining:
            selected_buckets.append(bucket_id)
            n_remaining -= size
    return bucket.isin(selected_buckets)


def with_row_key(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique string surrogate key made of the row's content hash and its row number among duplicates.

    The keys don't depend on row order, so sampling by them is deterministic.
    """
    content_hash = xxhash64(to_json(struct(*df.columns)))
    hashed_df = checkpoint(
        df.withColumns(
            {"_content": content_hash, "_row": monotonically_increasing_id()}
        )
    )
    numbered_df = scan_groups(hashed_df, ["_content"], ["_row"], _copy=position())
    return numbered_df.select(
        *df.columns, concat_ws("/", F.hex("_content"), "_copy").alias(output_col)
    )


def compute_class_balance(customers: DataFrame) -> DataFrame:
    """Compute each churn class's size, share, balanced weight and rows needed to match the majority class."""
    class_counts = customers.groupBy("churn").agg(count("*").alias("n_customers"))
    summary_df = class_counts.agg(
        collect_list(struct("churn", "n_customers")).alias("classes"),
        F.sum("n_customers").alias("n_all"),
        F.max("n_customers").alias("n_largest"),
    )
    class_size = col("n_customers")
    return summary_df.select("*", inline("classes")).select(
        "churn",
        class_size,
        (class_size / col("n_all")).alias("share"),
        (col("n_all") / (F.size("classes") * class_size)).alias("weight"),
        (col("n_largest") - class_size).alias("n_to_add"),
    )
