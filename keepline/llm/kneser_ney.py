"""Perplexity scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Text with very high or suspiciously low perplexity under a model of high-quality text is a candidate for removal.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from keepline.llm.arrays import hash_columns, row_sums
from keepline.llm.hash_arrays import distribute_to_executors
from keepline.llm.ngram_counts import (
    CONTEXT_WIDTH,
    CountTable,
    TokenStream,
    count_ngrams,
    count_words,
)
from keepline.llm.texts import iter_text_batches
from keepline.runtime import new_scratch_path
from keepline.sources import files

ORDER = 3
# Each batch performs lookups in every shard, so avoid small batches.
_MAX_BATCH_BYTES = 4 << 20
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log10_probability": pa.float64(),
        "unigram_log10": pa.float64(),
    }
)
_LookupFn = Callable[[np.ndarray], np.ndarray]


def discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, falling back to fixed values if the corpus is too small."""
    n = [0, *counts_of_counts]
    if all(n[1:5]):
        ratio = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array([0.0, *_FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class KneserNeyModel:
    """File locations and summary statistics of a trained model. The n-gram counts are never collected to the driver.

    Texts are ASCII-lowercased, split on ASCII whitespace, left-padded with start tokens and terminated with
    one end token. All out-of-vocabulary words map to a single unknown token, which gets its share of the mass
    that the unigram level redistributes uniformly. Every probability is therefore positive, and the
    probabilities for any context sum to 1.
    """

    vocabulary: CountTable
    tables: list[CountTable]

    @property
    def n_train_tokens(self) -> int:
        return self.vocabulary.total

    @property
    def n_outcomes(self) -> int:
        """The vocabulary size, including the unknown token."""
        return sum(self.vocabulary.counts_of_counts) + 1

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``log10_probability``, ``perplexity`` and ``unigram_log10`` for each ``text``.

        ``unigram_log10`` is the log probability under a unigram model with add-0.5 smoothing, a baseline for
        measuring the gain from context. A null text is scored as a single end token. Existing columns with these
        names are overwritten and all others are preserved. No shuffle is needed: each task memory-maps the model
        files, so workers on the same machine share their pages.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab_lookup = self.vocabulary.open(2)
            ngram_lookups = [
                *(table.open(CONTEXT_WIDTH) for table in self.tables[:-1]),
                self.tables[-1].open(1),
            ]
            for batch in batches:
                for texts in iter_text_batches(batch, _MAX_BATCH_BYTES):
                    yield self._scores(
                        TokenStream.of(texts, vocab_lookup, len(ngram_lookups)),
                        ngram_lookups,
                    )

        scores = arrow_udf(score_batches, from_arrow_type(_SCORES_TYPE))("text")
        perplexity = F.pow(10.0, -scores["log10_probability"] / scores["n_tokens"])
        return documents.withColumns(
            {name: scores[name] for name in _SCORES_TYPE.names}
            | {"perplexity": perplexity}
        )

    def _scores(
        self, stream: TokenStream, ngram_lookups: list[_LookupFn]
    ) -> pa.StructArray:
        unigram_probs = (stream.counts + 0.5) / (
            self.n_train_tokens + 0.5 * self.n_outcomes
        )
        per_token = (
            stream.counts > 0,
            np.log10(self._probabilities(stream, ngram_lookups)),
            np.log10(unigram_probs),
        )
        columns = [
            np.diff(stream.offsets),
            *(row_sums(values, stream.offsets) for values in per_token),
        ]
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in columns], fields=list(_SCORES_TYPE)
        )

    def _probabilities(
        self, stream: TokenStream, ngram_lookups: list[_LookupFn]
    ) -> np.ndarray:
        """Interpolate token probabilities from the uniform distribution up through each order, skipping unseen contexts."""
        n1, n2, *n3_plus = self.tables[0].counts_of_counts
        contexts = np.array([[0, self.tables[0].total, n1, n2, sum(n3_plus)]])
        probs = np.full(len(stream.places), 1 / self.n_outcomes)
        for order, (table, lookup) in enumerate(
            zip(self.tables, ngram_lookups, strict=True), start=1
        ):
            n_ngrams = len(stream.ids) - order + 1
            entries = lookup(
                hash_columns(
                    [stream.ids[offset : offset + n_ngrams] for offset in range(order)]
                )
            )
            counts = entries[stream.places - order + 1, 0]
            totals = contexts[:, 1]
            order_discounts = discounts(table.counts_of_counts)
            numerator = (
                counts
                - order_discounts[np.minimum(counts, 3)]
                + contexts[:, 2:] @ order_discounts[1:] * probs
            )
            np.divide(numerator, totals, out=probs, where=totals > 0)
            contexts = entries[stream.places - order]
        return probs


def train_language_model(
    documents: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    tokens_per_shard: int = 1_000_000,
) -> KneserNeyModel:
    """Train a model on all n-grams in ``text`` and save it to a new ``folder``, by default in shared scratch storage.

    The input is scanned twice. A null text counts as a single end token, and rows are not deduplicated.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    folder = files.qualify_path(
        spark, folder or new_scratch_path(spark, "language-model")
    )
    if files.exists(spark, f"{folder}/model.json"):
        raise FileExistsError(f"{folder} already holds a model")
    run_id = uuid.uuid4().hex
    vocabulary = count_words(documents, f"{folder}/words-{run_id}")
    tables = count_ngrams(
        documents, vocabulary, order, f"{folder}/ngrams-{run_id}", tokens_per_shard
    )
    model = KneserNeyModel(vocabulary, tables)
    files.create_json(spark, f"{folder}/model.json", asdict(model))
    return model


def load_language_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a trained model from ``folder`` to score another corpus."""
    metadata = files.read_json(spark, f"{folder}/model.json")
    model = KneserNeyModel(
        CountTable(**metadata["vocabulary"]),
        [CountTable(**table) for table in metadata["tables"]],
    )
    if model.n_train_tokens:
        distribute_to_executors(spark, model.vocabulary.folder)
        distribute_to_executors(spark, model.tables[0].folder)
    return model
