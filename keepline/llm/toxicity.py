"""Score document toxicity with a convolutional classifier and flag documents using per-language thresholds."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    try_divide,
)

from keepline.llm.conv_net import ConvNet, ConvNetSettings
from keepline.llm.examples import (
    SampleBounds,
    collect_training_examples,
    deduplicate_labels,
)
from keepline.llm.frames import SideTable, document_key, exclude_documents
from keepline.llm.texts import map_text_batches
from keepline.runtime import checkpoint

DEFAULT_THRESHOLD = 0.3
_CANDIDATE_THRESHOLDS = [step / 20 for step in range(1, 20)]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    settings: ConvNetSettings = ConvNetSettings(),
) -> ConvNet:
    """Train a text-only classifier on ``labels`` (doc_id, toxic), using a sample limited by ``bounds``."""
    return ConvNet.train(
        *collect_training_examples(
            documents, deduplicate_labels(labels, "toxic"), bounds
        ),
        settings
    )


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD, min_per_class: int = 20
) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximises F1 against ``label`` for each ``lang``.

    The model is less confident in underrepresented languages, so a global threshold would treat languages unequally.
    Uses all rows and omits languages with fewer than ``min_per_class`` rows in either class. Ties go to the
    threshold closest to ``default``, then to the lower one.
    """
    n_toxic = count_if("label")
    candidates = []
    for threshold in _CANDIDATE_THRESHOLDS:
        flagged = col("score") >= threshold
        f1 = try_divide(
            2 * count_if(flagged & col("label")), count_if(flagged) + n_toxic
        )
        distance = lit(round(abs(threshold - default), 9))
        candidates.append(
            struct(
                (-f1).alias("loss"),
                distance.alias("distance"),
                lit(threshold).alias("value"),
            )
        )
    return (
        scored.groupBy("lang")
        .agg(
            least(*candidates)["value"].alias("threshold"),
            least(n_toxic, count_if(~col("label"))).alias("n"),
        )
        .filter(col("n") >= min_per_class)
        .drop("n")
    )


def flag_toxic(
    documents: DataFrame,
    model: ConvNet,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``document`` (the key), ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for every row.

    Scores range from 0 to 1 and depend only on the full text; null text is scored as an empty string.
    Thresholds are calibrated on all labelled rows. A null language is treated as "", and languages with too few
    labels fall back to ``default``. Duplicate rows get identical results, and other columns are ignored.
    """
    score = map_text_batches(
        lambda texts: pa.array(model.predict(texts)), "text", pa.float64()
    )
    language = coalesce("lang", lit(""))
    scored = checkpoint(
        documents.select(
            document_key(), "doc_id", language.alias("lang"), score.alias("score")
        )
    )
    thresholds = calibrate_thresholds(
        scored.join(deduplicate_labels(labels, "toxic"), "doc_id"), default
    )
    threshold = coalesce("threshold", lit(default))
    return (
        SideTable(thresholds, "lang")
        .attach_to(scored)
        .select(
            *scored.columns,
            threshold.alias("threshold"),
            (col("score") >= threshold).alias("flagged")
        )
    )


def drop_toxic(documents: DataFrame, model: ConvNet, labels: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``flag_toxic``, preserving all input columns."""
    return exclude_documents(
        documents, flag_toxic(documents, model, labels).filter("flagged")
    )
