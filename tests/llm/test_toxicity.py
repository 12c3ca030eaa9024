"""Tests for the toxicity classifier, including gradient checks and held-out evaluation. All insults are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from railtally.llm import text_cnn
from railtally.llm.queries import HOLDOUT_PREDICATE, table, toxicity_scores
from railtally.llm.text_cnn import TextCnn
from railtally.llm.toxicity import calibrate_thresholds, fit_toxicity
from railtally.operators.relational import with_columns, create_local_df
from tests.comparing import assert_same_frames, assert_same_rows
from tests.llm.corpora import documents, random_text


def generate_labelled_texts(seed: int, count: int) -> tuple[list[str], np.ndarray]:
    rng = Random(seed)
    labels = np.arange(count) % 5 == 0
    insults = [
        rng.choice(["Zorkwit!", "smurgle", "you nitwomp,"]) * int(label)
        for label in labels
    ]
    return [
        f"{random_text(rng, rng.randrange(40))} {insult} {random_text(rng, 9)}"
        for insult in insults
    ], labels


@pytest.fixture(scope="module")
def network() -> TextCnn:
    texts, labels = generate_labelled_texts(13, 400)
    return TextCnn.fit(pa.array(texts), labels)


def test_classifies_unseen_texts(network):
    texts, labels = generate_labelled_texts(14, 300)

    assert ((network.scores(pa.array(texts)) >= 0.3) == labels).all()


def test_score_covers_full_text_and_is_independent_of_batching(network, monkeypatch):
    long_text = random_text(Random(15), 50_000)
    texts = ["", "smurgle", "", long_text, f"{long_text} smurgle", "abc"]
    individual_scores = [network.scores(pa.array([text]))[0] for text in texts]

    monkeypatch.setattr(text_cnn, "_POSITIONS_AT_ONCE", 7)

    assert network.scores(pa.array(texts)) == pytest.approx(individual_scores, rel=1e-4)
    assert [score >= 0.3 for score in individual_scores] == [
        False,
        True,
        False,
        False,
        True,
        False,
    ]


def test_distinguishes_repeated_insults_from_single_occurrence():
    rng, labels = Random(22), np.arange(900) % 5 == 0

    def make_text(n_insults: int) -> str:
        return " smurgle ".join(
            random_text(rng, 24 // (n_insults + 1)) for _ in range(n_insults + 1)
        )

    texts = pa.array(
        [make_text(3 if label else rng.random() < 0.15) for label in labels]
    )

    assert (
        (TextCnn.fit(texts[:600], labels[:600]).scores(texts[600:]) >= 0.3)
        == labels[600:]
    ).all()


def test_applies_unicode_case_folding_and_scores_invalid_utf8(network):
    upper_slots, lower_slots = (
        text_cnn._slots(pa.array([text]))[0]
        for text in ("ÉTÉ GROSS ШУМ", "été groß шум")
    )
    invalid_utf8 = pa.array([b"\xff\xc3 smurgle"]).view(pa.string())

    assert (upper_slots == lower_slots).all() and network.scores(invalid_utf8)[0] >= 0.3


def test_k_max_pool_returns_top_values_per_segment():
    activations = np.random.default_rng(23).integers(6, size=(4, 30)).astype(float)
    segment_starts = np.array([0, 1, 3, 20])

    values, columns = text_cnn._k_max_pool(activations.copy(), segment_starts, 3)

    for segment, actual, indices in zip(
        np.hsplit(activations, segment_starts[1:]), values, columns, strict=True
    ):
        expected = -np.sort(-segment)[:, :3].T
        assert (actual[: len(expected)] == expected).all() and np.isneginf(
            actual[len(expected) :]
        ).all()
        assert (activations[np.arange(4), indices[: len(expected)]] == expected).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    labels = np.array([1, 0, 1])
    slots, bounds = text_cnn._slots(pa.array(["one two three four", "two five", "six"]))
    shapes = [
        (text_cnn.TABLE_ROWS, text_cnn.ROW_SIZE),
        (6, 72),
        6,
        (text_cnn.POOLING_TOP_K, 6),
        1,
    ]
    parameters = [rng.normal(0, 0.3, shape) for shape in shapes]
    model = TextCnn(np.empty(0), *parameters)
    evidence = rng.random(slots.shape)

    def compute_loss() -> float:
        probability = model._probability(model._pool(slots, bounds, evidence)[0])
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    dense_grads, row_indices, row_grads = model.gradients(
        slots, bounds, evidence, labels
    )
    table_grad = np.zeros_like(model.table)
    np.add.at(table_grad, row_indices, row_grads)
    for parameter, gradient in zip(parameters, [table_grad, *dense_grads], strict=True):
        baseline_loss = compute_loss()
        step = 1e-4 * rng.normal(size=parameter.shape)
        parameter += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=0.03
        )
        parameter -= step


def test_calibrates_threshold_per_language(spark):
    rows = [
        ("shy", 0.155, True),
        ("shy", 0.05, False),
        ("loud", 0.905, True),
        ("loud", 0.605, False),
    ] * 20
    rows += [("rare", 0.8, False), ("even", 1.0, True), ("even", 0.0, False)]

    thresholds_df = calibrate_thresholds(
        create_local_df(spark, rows, "lang string, score double, label boolean")
    )

    assert dict(thresholds_df.collect()) == {
        "shy": 0.15,
        "loud": 0.61,
        "rare": 0.3,
        "even": 0.3,
    }


def test_handles_edge_case_rows_and_labels(spark):
    texts, labels = generate_labelled_texts(17, 400)
    training_docs = documents(
        spark,
        [(i, text, "en") for i, text in enumerate([*texts, None])],
        ", lang string",
    )
    label_rows = [
        *enumerate(labels.astype(int).tolist()),
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    clean_rows = [
        (1, None, "en"),
        (2, "", "new"),
        (None, "abc", None),
        (3, "abc", "en"),
        (3, "abc", "en"),
    ]
    docs = documents(
        spark,
        [*clean_rows, (4, "abc smurgle", None), (5, "Zorkwit", "en")],
        ", lang string",
    )

    model = fit_toxicity(
        training_docs,
        create_local_df(spark, label_rows, "doc_id long, toxic int"),
        max_training_rows=250,
    )

    filtered_df = model.drop_rejected(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text", "lang").collect(), clean_rows)
    assert sorted(
        model.score(docs).filter("rejected AND score <= 1").select("doc_id").collect()
    ) == [(4,), (5,)]
    assert model.score(docs.limit(0)).collect() == []


def test_model_fitted_without_labels_rejects_nothing(spark):
    model = fit_toxicity(
        documents(spark, [], ", lang string"),
        create_local_df(spark, [], "doc_id long, toxic int"),
    )

    assert (
        model.drop_rejected(
            documents(spark, [(1, "smurgle", "en")], ", lang string")
        ).count()
        == 1
    )


def test_held_out_precision_and_recall(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    holdout_df = (
        toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(table(spark, corpus_dir, "labels"), "doc_id")
    )

    true_positives, n_flagged, n_toxic = holdout_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()

    assert true_positives >= 0.85 * n_flagged and true_positives >= 0.85 * n_toxic


def test_scores_ignore_held_out_labels_languages_and_sources(spark, data_dir, tmp_path):
    corpus_dir = str(data_dir / "sf0.001")
    with_columns(
        table(spark, corpus_dir, "documents"), lang="'xx'", source="'yy'"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels_df = with_columns(
        table(spark, corpus_dir, "labels"),
        toxic=f"IF({HOLDOUT_PREDICATE}, 1 - toxic, toxic)",
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    baseline_df, altered_df = (
        toxicity_scores(spark, path) for path in (corpus_dir, str(tmp_path))
    )

    assert_same_frames(
        altered_df.select("doc_id", "score"), baseline_df.select("doc_id", "score")
    )
