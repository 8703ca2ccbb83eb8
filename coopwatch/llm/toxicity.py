"""Toxicity classification of documents using a text CNN and per-language rejection thresholds."""

import io
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coopwatch.llm.arrays import Ragged, chunk_batches, text_slices
from coopwatch.llm.frames import (
    ROW_STRUCT,
    null_safe_key,
    store,
    text_or_empty,
    uniform,
    unwrap_columns,
    wrap_columns,
)
from coopwatch.llm.text_cnn import TextCnnSettings, TextCnn, hash_words, train
from coopwatch.operators.joins import Lookup
from coopwatch.runtime import materialize

_DEFAULT_THRESHOLD = 0.5
_SCORE_BINS = 100
_BYTES_PER_ROW = 200
_MAX_TRAIN_FRACTION = 0.9

# Penalty, in errors, for each 0.1 that a threshold deviates from the default. Prevents overitting to a few labels.
_ERRORS_PER_TENTH = 1.0


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_bytes: int = 24 << 20,
    settings: TextCnnSettings = TextCnnSettings(),
    keep_text: bool = True,
) -> DataFrame:
    """Add a ``score`` from 0 to 1, the ``threshold`` for the document's ``lang``, and a ``rejected`` flag.

    ``labels`` has columns ``doc_id`` and ``toxic``. The model uses only the text and is trained on up to
    ``sample_bytes`` of deduplicated, untruncated labelled texts, with half the budget per class. The remaining
    labelled documents (at least 10%) are held out to calibrate the thresholds. The scored rows are persisted, so set
    ``keep_text=False`` if the text is not needed.

    Labels with a null id or a value other than 0 or 1 are ignored, and conflicting labels resolve to 1. Null text is
    scored as empty, a null ``lang`` is a separate language, and languages without labels use a threshold of 0.5. If
    there are no labels, nothing is rejected. Duplicate rows are preserved and get the same score.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    labels = Lookup.of(
        valid_labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) AS toxic")),
        ["doc_id"],
    )
    text = text_or_empty()
    wrapped_df = wrap_columns(
        docs,
        doc_id=F.col("doc_id"),
        text=text,
        text_key=F.xxhash64(text),
        language=null_safe_key(F.col("lang")),
    )

    model, train_keys = _fit_classifier(wrapped_df, labels, sample_bytes, settings)
    scored_df = wrapped_df.withColumn(
        "score", score(docs.sparkSession, model, F.col("text"))
    ).drop("text")
    scored_df = store(
        (
            scored_df
            if keep_text
            else scored_df.withColumn(ROW_STRUCT, F.col(ROW_STRUCT).dropFields("text"))
        ),
        "scores",
    )

    holdout_df = train_keys.join(labels.join(scored_df.drop(ROW_STRUCT)), "left_anti")
    calibrated_df = Lookup.of(calibrate_thresholds(holdout_df), ["language"]).join(
        scored_df, "left"
    )
    threshold = F.coalesce("threshold", F.lit(_DEFAULT_THRESHOLD))
    return unwrap_columns(
        calibrated_df,
        score=F.col("score"),
        threshold=threshold,
        rejected=F.col("score") >= threshold,
    )


def score(spark: SparkSession, model: TextCnn, text: Column) -> Column:
    """Score the full text with a broadcast copy of the model, whose size is fixed by its settings."""
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = TextCnn(**broadcast_params.value)
        return pa.array(
            np.concatenate(
                [
                    local_model.scores(hash_words(texts[rows]))
                    for rows in text_slices(texts)
                ]
            )
        )

    return F.arrow_udf(score_batch, "double")(text)


def calibrate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Return the ``score`` threshold per ``language`` that minimizes the regularized error count against ``toxic``."""
    score_bin = F.least(
        F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
    ).alias("bin")
    counts = scored_df.groupBy("language", "toxic", score_bin).count()
    histograms = counts.groupBy("language").agg(
        F.collect_list(F.struct("toxic", "bin", "count")).alias("histogram")
    )

    def evaluate_threshold(threshold_bin: Column) -> Column:
        misclassified = F.filter(
            "histogram",
            lambda entry: (entry["bin"] >= threshold_bin) != (entry["toxic"] == 1),
        )
        threshold = threshold_bin / _SCORE_BINS
        penalty = 10 * _ERRORS_PER_TENTH * F.abs(threshold - _DEFAULT_THRESHOLD)
        cost = F.aggregate(
            misclassified, penalty, lambda acc, entry: acc + entry["count"]
        )
        return F.struct(cost.alias("cost"), threshold.alias("threshold"))

    best = F.array_min(
        F.transform(F.sequence(F.lit(1), F.lit(_SCORE_BINS - 1)), evaluate_threshold)
    )
    return histograms.select("language", best["threshold"].alias("threshold"))


def _fit_classifier(
    df: DataFrame, labels: Lookup, sample_bytes: int, settings: TextCnnSettings
) -> tuple[TextCnn, Lookup]:
    """Train on a stratified sample and return the model and the keys of its training texts."""
    sizes_df = df.select(
        "doc_id", "text_key", (F.octet_length("text") + _BYTES_PER_ROW).alias("n_bytes")
    )
    labelled_df = materialize(
        labels.join(sizes_df)
        .groupBy("text_key", "n_bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    fractions = [_MAX_TRAIN_FRACTION] * 2
    for toxic, n_bytes in labelled_df.groupBy("toxic").sum("n_bytes").collect():
        fractions[toxic] = min(fractions[toxic], sample_bytes / 2 / n_bytes)

    sample_key = uniform(F.lit(settings.seed), "text_key")
    sample_df = labelled_df.filter(sample_key < F.get(F.lit(fractions), "toxic"))
    sample_df = sample_df.withColumn(
        "so_far", F.sum("n_bytes").over(Window.partitionBy("toxic").orderBy(sample_key))
    )
    train_keys = Lookup.of(
        sample_df.filter(F.col("so_far") <= sample_bytes / 2).select(
            "text_key", "toxic"
        ),
        ["text_key"],
    )
    model = _train_on_executor(
        train_keys.join(df.select("text_key", "text")).dropDuplicates(["text_key"]),
        settings,
    )
    # Correct the intercept for the minority class being sampled at a higher rate.
    model.intercept += math.log(fractions[0] / fractions[1])
    return model, train_keys


def _train_on_executor(sample_df: DataFrame, settings: TextCnnSettings) -> TextCnn:
    """Train on an executor, so the driver collects only the model and not the bounded sample."""

    def train_model(batches: Iterable[pa.RecordBatch]) -> TextCnn:
        words = [hash_words(pa.array([], pa.string()))]
        labels = []
        for batch in chunk_batches(batches, "text"):
            words.append(hash_words(batch["text"]))
            labels.extend(batch["toxic"].to_pylist())
        words = Ragged.concatenate(words)
        return train(words, np.array(labels, np.int32), settings)

    def train_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        archive = io.BytesIO()
        np.savez_compressed(archive, **vars(train_model(batches)))
        yield pa.record_batch({"archive": [archive.getvalue()]})

    # Spark runs no task if it knows the sample is empty, so there may be no results.
    results = (
        sample_df.repartition(1)
        .sortWithinPartitions("text_key")
        .mapInArrow(train_and_serialize, "archive binary")
        .collect()
    )
    return (
        TextCnn(**np.load(io.BytesIO(results[0].archive)))
        if results
        else train_model([])
    )
