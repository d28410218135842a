"""Test the distributed Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark import SparkFiles

from keepline.llm import hash_arrays
from keepline.llm.jobs import language_model_scores
from keepline.llm.kneser_ney import discounts, load_language_model, train_language_model
from tests.llm.corpus import (
    ascii_lower,
    make_documents,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
    split_words,
)
from tests.support import read_arrow_table


def reference_tokenize(text):
    return [*split_words(ascii_lower(text)), "\nend"]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            frequencies = Counter(counts.values())
            self.discounts[length] = discounts(
                [frequencies[count] for count in range(1, 6)]
            ).tolist()
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        padded = ["\nstart"] * (self.order - 1) + reference_tokenize(text)
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = self.masses[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10, 7]).tolist() == pytest.approx([0, 0.5, 1.4, 2.0])
    assert (
        discounts([100, 0, 20, 10, 7]).tolist()
        == discounts([100, 1, 90, 1, 0]).tolist()
        == [0, 0.5, 1, 1.5]
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_edge_case_scores_match_reference(spark, order):
    train_rows = make_edge_case_rows(20_000)
    model = train_language_model(
        make_documents(spark, train_rows, clashing=True), order, tokens_per_shard=3000
    )
    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    scored = model.score(
        make_documents(
            spark, [*train_rows, (80, prose(80)), (81, "unheard of")], clashing=True
        )
    ).collect()
    assert len(scored) == len(train_rows) + 2
    for row in scored:
        assert (row.n_tokens, row.score) == (len(reference_tokenize(row.text)), "mine")
        assert row.log10_probability == pytest.approx(
            reference.score(row.text), rel=1e-10
        )
        assert row.perplexity == pytest.approx(
            10 ** (-row.log10_probability / row.n_tokens)
        )


def test_reference_probabilities_sum_to_one_for_any_context():
    reference = ReferenceKneserNey([prose(seed) for seed in range(40)], 3)
    for context in [
        ("\nstart", "\nstart"),
        ("ba", "ko"),
        ("unseen", "ba"),
        ("ba", "unseen"),
    ]:
        vocabulary = [*reference.followers[()], "unknown"]
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_saved_model_has_lower_perplexity_on_training_word_order(spark, tmp_path):
    train_df = make_documents(
        spark, ["the cat sat on the mat", "the dog sat on the rug"] * 3
    )
    train_language_model(train_df, folder=str(tmp_path))
    test_df = make_documents(
        spark, ["the cat sat on the rug", "rug the on sat cat the"]
    )
    fluent_row, reversed_row = (
        load_language_model(spark, str(tmp_path))
        .score(test_df)
        .orderBy("doc_id")
        .collect()
    )
    assert fluent_row.perplexity < reversed_row.perplexity / 3
    assert fluent_row.unigram_log10 == pytest.approx(reversed_row.unigram_log10)
    with pytest.raises(FileExistsError):
        train_language_model(train_df, folder=str(tmp_path))


def test_model_on_unmounted_storage_is_fetched_via_spark_files(
    spark, tmp_path, monkeypatch
):
    documents_df = make_documents(spark, [prose(1), prose(2)])
    expected = collect_sorted_rows(
        train_language_model(documents_df, folder=str(tmp_path)).score(documents_df),
        "*",
    )
    monkeypatch.setattr(hash_arrays, "_MOUNTED_SCHEMES", ())
    model = load_language_model(spark, str(tmp_path))
    assert collect_sorted_rows(model.score(documents_df), "*") == expected
    assert Path(SparkFiles.get(Path(model.vocabulary.folder).name)).is_dir()


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_documents(spark, []))
    actual = collect_sorted_rows(
        model.score(make_documents(spark, ["a b"])),
        "n_tokens",
        "n_known",
        "log10_probability",
        "unigram_log10",
    )
    assert actual == [(3, 0, 0.0, 0.0)]
    assert model.score(make_documents(spark, [])).count() == 0


def test_job_excludes_holdout_split_from_training(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_arrow_table(small_dir, "documents").to_pylist()
    }
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    }
    reference = ReferenceKneserNey(train_texts.values(), 3)
    counts = Counter(
        token for text in train_texts.values() for token in reference_tokenize(text)
    )
    actual = language_model_scores(spark, small_dir).collect()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        token_counts = [
            counts[token] for token in reference_tokenize(texts[row.doc_id])
        ]
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-10)
