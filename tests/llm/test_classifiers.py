"""Test the toxicity and quality classifiers for numerical correctness and accuracy on held-out texts."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from keepline.llm import conv_net
from keepline.llm.conv_net import ConvNet, ConvNetSettings
from keepline.llm.examples import (
    SampleBounds,
    sample_labelled_documents,
    collect_training_examples,
    deduplicate_labels,
)
from keepline.llm.jobs import quality_scores, toxicity_scores
from keepline.llm.quality import drop_low_quality, quality_score, train_quality_model
from keepline.llm.subwords import Features, SubwordClassifier, SubwordSettings
from keepline.llm.tables import TABLE_SCHEMAS, read_corpus_table
from keepline.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    flag_toxic,
    train_toxicity_model,
)
from keepline.runtime import create_local_dataframe
from tests.llm.corpus import (
    make_documents,
    make_toxic_text,
    junk,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_rows,
    write_corpus,
)
from tests.support import to_pandas, get_physical_plan, roc_area, read_arrow_table


def make_labels(spark, rows):
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["labels"])


@pytest.fixture(scope="module")
def net():
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else prose(seed) for seed in range(200)
    ]
    return ConvNet.train(
        pa.array(texts), (np.arange(200) % 5 == 0).astype(int), ConvNetSettings()
    )


@pytest.fixture(scope="module")
def classifier():
    texts = [junk(seed) if seed % 5 == 0 else prose(seed) for seed in range(200)]
    return SubwordClassifier.train(
        pa.array(texts), (np.arange(200) % 5 > 0).astype(int), SubwordSettings()
    )


def test_gradients_match_finite_differences():
    texts = pa.array([make_toxic_text(1, 9), prose(2, 9), "", make_toxic_text(3, 9)])
    labels = np.array([1, 0, 0, 1])
    net = ConvNet.train(texts, labels, ConvNetSettings(min_steps=1, min_uses=1))
    rng = np.random.default_rng(1)
    param_names = ("filters", "filter_bias", "weights", "bias", "embeddings")
    for name in param_names:
        setattr(net, name, getattr(net, name).astype(np.float64))
    net.embeddings[1:] = rng.normal(0, 0.3, net.embeddings[1:].shape)
    net.filter_bias += 0.05

    words, word_rows = net._encode(texts)
    *gradients, (embedding_indices, embedding_gradients) = net.gradients(
        word_rows[words.codes], words.offsets, labels
    )
    gradients.append(np.zeros_like(net.embeddings))
    np.add.at(gradients[-1], embedding_indices, embedding_gradients)
    for name, gradient in zip(param_names, gradients, strict=True):
        original = getattr(net, name)
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        losses = []
        for value in (original + step, original - step, original):
            setattr(net, name, value)
            losses.append(-np.log(np.abs(1 - labels - net.predict(texts))).mean())
        assert losses[0] - losses[1] == pytest.approx(
            2 * (gradient * step).sum(), rel=0.01
        )


def test_detects_insults_in_long_text_regardless_of_position_and_case(net):
    long_text = prose(300, 80_000)
    scores = net.predict(
        pa.array(
            [
                long_text,
                f"{long_text} «DIMWIT», halfwit!",
                f"Dimwits and blockheads. {long_text}",
            ]
        )
    )
    assert scores[0] < 0.1 and scores[1:].min() > 0.5


def test_scores_are_independent_of_batching_and_chunk_size(net, monkeypatch):
    texts = [
        make_toxic_text(1, 5),
        "",
        prose(2, 5),
        "dimwit",
        "",
        prose(3, 40),
        "halfwit ba",
    ]
    unbatched_scores = [net.predict(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(conv_net, "_WORDS_PER_STEP", 4)
    assert net.predict(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-6)


def test_wide_filters_learn_word_order():
    def make_text(seed):
        return f"{prose(seed, 8)} {['', 'rotten egg', '', 'egg rotten'][seed % 4]} {prose(-seed, 8)}"

    labels = (np.arange(600) % 4 == 1).astype(int)
    net = ConvNet.train(
        pa.array(map(make_text, range(400))),
        labels[:400],
        ConvNetSettings(min_steps=400),
    )
    assert (
        (net.predict(pa.array(map(make_text, range(400, 600)))) >= 0.5) == labels[400:]
    ).mean() > 0.97


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scores = {"shy": (0.01, 0.12), "harsh": (0.62, 0.9), "clear": (0.0, 1.0)}
    rows = [
        (lang, pair[label], bool(label))
        for lang, pair in scores.items()
        for label in (0, 1)
    ] * 20
    scored_df = create_local_dataframe(
        spark, [*rows, ("rare", 0.1, True)], "lang string, score double, label boolean"
    )
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "shy": 0.1,
        "harsh": 0.65,
        "clear": 0.3,
    }


def test_toxicity_filter_handles_edge_case_rows(spark, net):
    toxic_rows = [
        (50, make_toxic_text(1)),
        (None, make_toxic_text(2)),
        (60, make_toxic_text(3)),
        (60, make_toxic_text(3)),
    ]
    corpus = make_documents(spark, make_edge_case_rows() + toxic_rows, clashing=True)
    labels = make_labels(
        spark, [(None, 1, 1), (60, None, None), (60, 1, 1), (60, 1, 0), (999, 0, 0)]
    )
    expected = [(doc_id, False) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, True) for doc_id, _ in toxic_rows
    ]
    assert collect_sorted_rows(
        flag_toxic(corpus, net, labels), "doc_id", "flagged"
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        drop_toxic(corpus, net, labels), "*"
    ) == collect_sorted_rows(
        make_documents(spark, make_edge_case_rows(), clashing=True), "*"
    )


def test_features_include_words_character_ngrams_and_end_token():
    features = Features.of(
        pa.array(["né né ab", "", ""]), SubwordSettings(gram_lengths=(2, 3))
    )
    # 14 features: né, <n, né, é>, <né, né>, one for the repeated word, six for ab, and the end token.
    assert features.shares(0)[1].tolist() == pytest.approx([1 / 14] * 14)
    assert features.shares(1)[0].tolist() == features.shares(2)[0].tolist() == [0]


def test_predictions_equal_softmax_of_mean_embedding(classifier):
    texts = pa.array([prose(500), junk(501), "", "ba"])
    features = Features.of(texts, classifier.settings)
    means = np.array(
        [
            weights @ classifier.embeddings[buckets]
            for buckets, weights in map(features.shares, range(4))
        ]
    )
    exp_logits = np.exp(means @ classifier.output + classifier.bias)
    for model in (classifier, classifier.folded()):
        assert model.predict(texts) == pytest.approx(
            exp_logits / exp_logits.sum(axis=1, keepdims=True), abs=1e-5
        )


def test_training_tolerates_empty_texts_with_conflicting_labels():
    texts = [junk(seed) if seed % 5 == 0 else prose(seed) for seed in range(200)] + [
        ""
    ] * 40
    classifier = SubwordClassifier.train(
        pa.array(texts), (np.arange(240) % 5 > 0).astype(int), SubwordSettings()
    )
    prose_scores, junk_scores = (
        classifier.predict(pa.array(map(make_text, range(300, 330))))[:, 1]
        for make_text in (prose, junk)
    )
    assert junk_scores.max() < 0.3 < prose_scores.min()
    assert classifier.predict(pa.array([""]))[0, 1] == pytest.approx(0.8, abs=0.1)


def test_quality_filter_handles_edge_case_rows(spark, classifier):
    scores = to_pandas(
        make_documents(spark, make_edge_case_rows()).select(
            "text", quality_score(classifier).alias("score")
        )
    )
    assert (
        scores.score.between(0, 1).all()
        and scores.fillna("").groupby("text").score.nunique().max() == 1
    )
    high_quality_rows = [
        (None, prose(600)),
        (1, prose(601)),
        (1, prose(601)),
        (2, prose(602, 60_000)),
    ]
    corpus = make_documents(
        spark,
        [*high_quality_rows, *((1, junk(seed)) for seed in range(700, 706))],
        clashing=True,
    )
    assert collect_sorted_rows(
        drop_low_quality(corpus, classifier), "*"
    ) == collect_sorted_rows(
        make_documents(spark, high_quality_rows, clashing=True), "*"
    )


@pytest.mark.parametrize("rows", [[], [None], [None, "", "a"]])
@pytest.mark.parametrize("labelled", [[], [(0, 1, 0)]])
def test_models_trained_without_toxic_or_low_quality_examples_drop_no_rows(
    spark, rows, labelled
):
    corpus = make_documents(spark, rows)
    labels = make_labels(spark, labelled)
    assert drop_toxic(
        corpus, train_toxicity_model(corpus, labels), labels
    ).count() == len(rows)
    assert drop_low_quality(corpus, train_quality_model(corpus, labels)).count() == len(
        rows
    )


def test_sample_respects_bounds_regardless_of_partitioning(spark):
    corpus = make_documents(
        spark, [f"{n:010}" for n in range(200)] + ["x" * 999], clashing=True
    )
    labels_df = deduplicate_labels(
        make_labels(spark, [(n, n % 2, None) for n in range(201)]), "quality"
    )
    texts, labels = collect_training_examples(
        corpus, labels_df, SampleBounds(max_bytes=405)
    )
    assert (
        len(texts) == 40
        and [int(text) % 2 for text in texts.to_pylist()] == labels.tolist()
    )
    assert (
        collect_training_examples(
            corpus.union(corpus).repartition(7), labels_df, SampleBounds(max_bytes=405)
        )[0]
        == texts
    )
    assert (
        len(collect_training_examples(corpus, labels_df, SampleBounds(max_rows=25))[0])
        == 25
    )


def test_sample_scans_corpus_once_without_shuffling_text_to_single_partition(
    spark, small_dir
):
    corpus, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    sample = sample_labelled_documents(
        corpus, deduplicate_labels(labels, "quality"), SampleBounds()
    )
    sample.collect()
    plan = get_physical_plan(sample)
    single_partition_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: (?:SinglePartition|hashpartitioning\(0,)",
        plan,
    )
    assert single_partition_inputs and not any(
        "text" in columns for columns in single_partition_inputs
    )
    assert plan.split("== Initial Plan ==")[0].count("Scan parquet") == 2


@pytest.mark.parametrize(
    ("job", "label", "fold", "least_area"),
    [
        (toxicity_scores, "toxic", (2, 4), 0.9),
        (quality_scores, "quality", (0, 5), 0.99),
    ],
)
def test_ranks_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path, job, label, fold, least_area
):
    result = to_pandas(job(spark, medium_dir)).set_index("doc_id").sort_index()
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0] for doc_id in result.index
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    labelled = (
        read_arrow_table(medium_dir, "labels").to_pandas().join(result, on="doc_id")
    )
    held_out = labelled[labelled.held_out]
    assert (
        roc_area(held_out[label], held_out.score) > least_area
        and (held_out.predicted == held_out[label]).mean() > 0.93
    )

    text_only_rows = [
        (row["doc_id"], row["text"], None, None, None)
        for row in read_arrow_table(medium_dir, "documents").to_pylist()
    ]
    training_labels = labelled.loc[
        ~labelled.held_out, ["doc_id", "quality", "toxic"]
    ].values.tolist()
    rerun_result = to_pandas(
        job(
            spark,
            write_corpus(
                spark, tmp_path, documents=text_only_rows, labels=training_labels
            ),
        )
    )
    assert list(rerun_result.sort_values("doc_id").score) == pytest.approx(
        list(result.score), abs=1e-6
    )
