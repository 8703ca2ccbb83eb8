"""Queries that train on the stored history. New models are saved to a scratch store and are not deployed."""

from pyspark.sql import DataFrame, SparkSession

from coopwatch.operators.evaluation import (
    backtest_weekly,
    detect_anomalies_iteratively,
    vote_across_seeds,
)
from coopwatch.operators.features import history_features
from coopwatch.plans.detect import detect
from coopwatch.plans.prepare import prepare
from coopwatch.plans.training import (
    train_on_readings,
    train_on_zscores,
    train_per_module,
)
from coopwatch.runtime import materialize, new_scratch_path
from coopwatch.schema import (
    FEATURES_SCHEMA,
    NODES_SCHEMA,
    READING_KEYS,
    SCORED_READINGS_SCHEMA,
    SENSORS,
)
from coopwatch.sources.catalog import read_table, table_path
from coopwatch.sources.models import ModelStore, ModuleModelStore
from coopwatch.sources.tables import FolderTable


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation and training jobs, and return every usable reading with its prediction."""
    readings = FolderTable(table_path(data_dir, "readings"))
    scratch_dir = new_scratch_path(spark, "detection")
    prepared = prepare(spark, readings, f"{scratch_dir}/prepared")
    _, results = detect(
        spark,
        readings,
        prepared.folder,
        f"{scratch_dir}/detected",
        FolderTable(f"{scratch_dir}/anomalies"),
    )
    return results.select(*SCORED_READINGS_SCHEMA)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the z-score archive, save it and return its node table."""
    store = _create_scratch_store(spark)
    train_on_zscores(read_table(spark, data_dir, "zscore_archive"), store)
    return read_table(spark, store.folder, "model_nodes").select(*NODES_SCHEMA)


def detect_on_module_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one shared forest on per-module features, so differences between modules are not mistaken for spikes."""
    readings = read_table(spark, data_dir, "readings")
    return train_on_readings(
        readings,
        _create_scratch_store(spark),
        per_module=True,
        keep=list(FEATURES_SCHEMA),
    )[1]


def detect_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model per module, so each device is scored against its own baseline."""
    store = ModuleModelStore(new_scratch_path(spark, "models"))
    return train_per_module(
        read_table(spark, data_dir, "readings"), store, keep=[*READING_KEYS, *SENSORS]
    )


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes of five forests per reading to distinguish stable anomalies from seed-dependent ones."""
    return vote_across_seeds(_load_features(spark, data_dir))


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each week would have had under a model fitted on the previous week."""
    model_family, results = backtest_weekly(_load_features(spark, data_dir))
    _create_scratch_store(spark).save_family(model_family)
    return results


def refit_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three times, excluding previously flagged rows, to detect masked anomalies."""
    model, predictions = detect_anomalies_iteratively(_load_features(spark, data_dir))
    _create_scratch_store(spark).save(spark, model)
    return predictions


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(history_features(read_table(spark, data_dir, "readings")))


def _create_scratch_store(spark: SparkSession) -> ModelStore:
    return ModelStore(new_scratch_path(spark, "models"))
