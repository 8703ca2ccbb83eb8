"""Queries that score the stored history with saved models, without training."""

from pyspark.sql import DataFrame, SparkSession

from coopwatch.operators import evaluation
from coopwatch.operators.features import drop_incomplete, history_features
from coopwatch.operators.forest import Model, explain_scores
from coopwatch.operators.live_features import derive_live_features
from coopwatch.plans.training import rescore, score_history
from coopwatch.runtime import new_scratch_path
from coopwatch.schema import SCORED_READINGS_SCHEMA
from coopwatch.sources.catalog import read_table
from coopwatch.sources.models import ModelStore
from coopwatch.sources.tables import FolderTable


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed forest's path length, score and flag for each complete row of the z-score archive."""
    complete = drop_incomplete(read_table(spark, data_dir, "zscore_archive"))
    scored = explain_scores(complete, ModelStore(data_dir).load(spark))
    return scored.select(
        "row_no", "mean_path", "raw_score", "anomaly_score", "anomalia"
    )


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole history with the deployed model and store the result."""
    target = FolderTable(new_scratch_path(spark, "scored"))
    rescore(read_table(spark, data_dir, "readings"), ModelStore(data_dir), target)
    return target.read_as(spark, SCORED_READINGS_SCHEMA)


def daily_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily anomaly rate per module."""
    scored = score_history(
        read_table(spark, data_dir, "readings"), ModelStore(data_dir).load(spark)
    )
    return evaluation.daily_rate(scored)


def contamination_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact score offsets at which the deployed forest would flag 0.1% to 5% of the history."""
    return evaluation.recalibrate(*_load_features_and_model(spark, data_dir))


def threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score offset that flags about 0.5% of the history, using a quantile sketch."""
    return evaluation.approximate_offset(*_load_features_and_model(spark, data_dir))


def module_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each module's 0.5% threshold under the deployed forest with the shared threshold."""
    return evaluation.offsets_by_module(*_load_features_and_model(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of the previous and deployed models per module."""
    deployed, previous = ModelStore(data_dir).load_last_two(spark)
    features = history_features(
        read_table(spark, data_dir, "readings"), deployed.per_module
    )
    return evaluation.compare_by_module(features, deployed, previous)


def live_vs_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids flagged by live scoring, batch scoring or both; late, duplicate and initial rows cause mismatches."""
    readings = read_table(spark, data_dir, "readings")
    model = ModelStore(data_dir).load(spark)
    live_scores = model.score(
        derive_live_features(readings, per_module=model.per_module)
    )
    return evaluation.compare_live_with_batch(
        live_scores, score_history(readings, model)
    )


def _load_features_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Model]:
    model = ModelStore(data_dir).load(spark)
    return (
        history_features(read_table(spark, data_dir, "readings"), model.per_module),
        model,
    )
