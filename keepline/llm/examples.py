"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
)

from keepline.functions.draws import random_uniform_by_key

_MIN_EXAMPLES = 16


@dataclass(frozen=True)
class SampleBounds:
    """Sample size limits: up to ``max_rows`` labelled documents are sampled, then capped at ``max_bytes`` in total.

    Texts are never truncated. Any text larger than 1/16 of ``max_bytes`` is excluded.
    """

    max_rows: int = 16_000
    max_bytes: int = 24 << 20


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Null ids and labels are dropped, and conflicts resolve to true."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("boolean")).alias("label")
    )


def collect_training_examples(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> tuple[pa.Array, np.ndarray]:
    """Collect sampled texts and labels to the driver, in a pseudorandom order that depends only on the ids.

    ``labels`` is the output of ``deduplicate_labels``.
    """
    sample = (
        sample_labelled_documents(documents, labels, bounds).toArrow().sort_by("place")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Return a sample with ``text``, ``label`` and ``place`` (the row number in the pseudorandom order).

    Documents that share an id are deduplicated by keeping the lexicographically greatest text.
    """
    sort_key = random_uniform_by_key("example", "doc_id")
    sampled_labels = labels.orderBy(sort_key, "doc_id").limit(bounds.max_rows)
    candidates = (
        documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= bounds.max_bytes // _MIN_EXAMPLES)
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    # The running total uses a single partition, so shuffle only the sizes (at most ``max_rows``) to it.
    # The texts themselves can far exceed ``max_bytes``.
    global_window = Window.partitionBy(lit(0)).orderBy(sort_key, "doc_id")
    selected_ids = (
        candidates.select("doc_id", octet_length("text").alias("n_bytes"))
        .select(
            "doc_id",
            row_number().over(global_window).alias("place"),
            F.sum("n_bytes").over(global_window).alias("end"),
        )
        .filter(col("end") <= bounds.max_bytes)
    )
    return candidates.join(broadcast(selected_ids), "doc_id").select(
        "text", "label", "place"
    )
