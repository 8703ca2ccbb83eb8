"""Tests for toxicity classification. The insults and surrounding text are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from coopwatch.llm.text_cnn import TextCnnSettings, compute_gradients, hash_words, train
from coopwatch.llm.toxicity import calibrate_thresholds, classify_toxicity
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)

SMALL_SETTINGS = TextCnnSettings(table_rows=1 << 14, min_steps=150)


def table(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(3)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


def pad_with_random_text(rng: random.Random, text: str) -> str:
    return f"{random_text(rng, rng.randrange(40))} {text} {random_text(rng, rng.randrange(40))}"


def test_held_out_accuracy_with_edge_case_rows_and_labels(spark):
    rng = random.Random(0)
    is_toxic = [doc_id % 4 == 0 for doc_id in range(600)]
    texts = [
        pad_with_random_text(
            rng, rng.choice(["Blockhead!", "nitwit", "dolt,"]) if toxic else ""
        )
        for toxic in is_toxic
    ]
    long_text = random_text(rng, 50_000)
    rows = [
        (doc_id, text, rng.choice(["en", "de", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (700, long_text, "xx"),
        (701, f"{long_text} nitwit", "xx"),
        *((*row, "en") for row in make_edge_case_documents()),
    ]
    labels = [(doc_id, int(is_toxic[doc_id])) for doc_id in range(400)]
    labels += [(0, 0), (None, 1), (1, None), (2, 7), (8000, 1)]
    docs = with_clashing_columns(table(spark, rows), "toxic", "Score", "language")
    predictions = classify_toxicity(
        docs, make_labels_df(spark, labels), settings=SMALL_SETTINGS
    ).collect()

    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and row.toxic == "mine" for row in predictions
    )
    rejected_ids = {row.doc_id for row in predictions if row.rejected}
    assert rejected_ids == {doc_id for doc_id in range(600) if is_toxic[doc_id]} | {701}


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    scored_df = classify_toxicity(
        table(spark, [(1, "dolt", "en")]),
        make_labels_df(spark, []),
        settings=SMALL_SETTINGS,
        keep_text=False,
    )
    assert scored_df.columns == ["doc_id", "lang", "score", "threshold", "rejected"]
    assert [(row.threshold, row.rejected) for row in scored_df.collect()] == [
        (0.5, False)
    ]
    assert (
        classify_toxicity(
            table(spark, []), make_labels_df(spark, [(1, 1)]), settings=SMALL_SETTINGS
        ).collect()
        == []
    )


def test_thresholds_are_calibrated_per_language(spark):
    rows = [
        ("shy", 1, 0.305),
        ("shy", 0, 0.105),
        ("loud", 1, 0.955),
        ("loud", 0, 0.795),
    ] * 10 + [("rare", 0, 0.9)]
    thresholds = calibrate_thresholds(
        spark.createDataFrame(rows, "language string, toxic int, score double")
    )
    assert dict(thresholds.collect()) == {"shy": 0.3, "loud": 0.8, "rare": 0.5}


def test_wide_filters_learn_word_order():
    rng = random.Random(1)
    targets = np.arange(1200) % 2
    texts = [
        pad_with_random_text(rng, "rotten egg" if target else "egg rotten")
        for target in targets
    ]
    model = train(
        hash_words(pa.array(texts[:1000])),
        targets[:1000],
        TextCnnSettings(table_rows=1 << 14, min_steps=800),
    )
    assert (
        np.mean(
            (model.scores(hash_words(pa.array(texts[1000:]))) >= 0.5) == targets[1000:]
        )
        >= 0.9
    )


@pytest.mark.parametrize("name", ["filters", "biases", "weights", "intercept", "table"])
def test_gradients_match_finite_differences(name):
    rng = random.Random(2)
    word_hashes = hash_words(pa.array([random_text(rng, 30) for _ in range(20)]))
    targets = np.arange(20) % 2
    model = train(
        word_hashes, targets, TextCnnSettings(table_rows=1 << 10, min_steps=3, epochs=0)
    )
    grads, embedding_indices, embedding_grads = compute_gradients(
        model, model.padded(model.rows_of(word_hashes)), targets
    )
    grads["table"] = np.zeros_like(model.table)
    grads["table"][embedding_indices] = embedding_grads
    max_grad_index = np.abs(grads[name]).argmax()
    losses = []
    for step in (1e-3, -2e-3):
        getattr(model, name).reshape(-1)[max_grad_index] += step
        losses.append(-np.log(np.abs(1 - targets - model.scores(word_hashes))).mean())
    assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
        grads[name].flat[max_grad_index], rel=0.05
    )
