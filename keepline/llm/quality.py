"""Score document quality with a classifier over subword embeddings."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from keepline.llm.examples import (
    SampleBounds,
    collect_training_examples,
    deduplicate_labels,
)
from keepline.llm.subwords import SubwordClassifier, SubwordSettings
from keepline.llm.texts import map_text_batches

MIN_SCORE = 0.3


def train_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    bounds: SampleBounds = SampleBounds(max_bytes=16 << 20),
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordClassifier:
    """Train a classifier to predict ``quality`` from text alone, using a sample limited by ``bounds``.

    ``labels_df`` has ``doc_id`` and ``quality``. With no labelled documents, the model scores every text 0.5.
    """
    return SubwordClassifier.train(
        *collect_training_examples(
            documents_df, deduplicate_labels(labels_df, "quality"), bounds
        ),
        settings
    )


def quality_score(model: SubwordClassifier, text_col: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Scoring is deterministic; null is treated as empty."""
    folded_model = model.folded()
    return map_text_batches(
        lambda texts: pa.array(folded_model.predict(texts)[:, 1]),
        text_col,
        pa.float64(),
    )


def drop_low_quality(
    documents_df: DataFrame, model: SubwordClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to documents scoring at least ``min_score``. Preserves all columns and requires no shuffle."""
    return documents_df.filter(quality_score(model) >= min_score)
