"""Train and score directly from a table, without the main jobs' intermediate files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coopwatch.operators.features import drop_incomplete, history_features
from coopwatch.operators.forest import ForestSettings, Model, train
from coopwatch.operators.model_family import train_family
from coopwatch.operators.scaling import Scaler
from coopwatch.runtime import materialize
from coopwatch.schema import SCORED_READINGS_SCHEMA
from coopwatch.sources.models import ModelStore, ModuleModelStore
from coopwatch.sources.tables import FolderTable


def train_on_readings(
    readings: DataFrame,
    store: ModelStore,
    settings: ForestSettings = ForestSettings(),
    *,
    per_module: bool = False,
    keep: Sequence[str] = (),
) -> tuple[Model, DataFrame]:
    """Train a single model on all readings and save it as a new version.

    Returns the saved model and a DataFrame with each feature row's ``keep`` columns and prediction.
    """
    features = materialize(history_features(readings, per_module))
    model, scored = train(features, settings, per_module=per_module, keep=keep)
    return store.save(readings.sparkSession, model), scored


def train_on_zscores(
    zscores: DataFrame,
    store: ModelStore,
    settings: ForestSettings = ForestSettings(),
    *,
    key_col: str = "row_no",
) -> tuple[Model, DataFrame]:
    """Like :func:`train_on_readings`, for the complete rows of a z-score table with a unique ``key_col``.

    The original scaler is unknown, so the saved model expects z-scores as input.
    """
    model, scored = train(
        drop_incomplete(zscores),
        settings,
        scaler=Scaler.identity(),
        identity=key_col,
        keep=[key_col],
    )
    return store.save(zscores.sparkSession, model), scored


def train_per_module(
    readings: DataFrame,
    store: ModuleModelStore,
    settings: ForestSettings = ForestSettings(),
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Train and save one model per module; return the training rows' ``keep`` columns and predictions."""
    features = materialize(history_features(readings, per_module=True))
    module_models, scored = train_family(
        features, ["modulo"], settings, per_module=True, keep=keep
    )
    store.save(module_models)
    return scored


def score_history(readings: DataFrame, model: Model) -> DataFrame:
    """Score every valid reading with complete features, without retraining the model."""
    return model.score(history_features(readings, model.per_module)).select(
        *SCORED_READINGS_SCHEMA
    )


def rescore(readings: DataFrame, store: ModelStore, target: FolderTable) -> None:
    """Run :func:`score_history` with the deployed model and overwrite ``target``."""
    target.overwrite(score_history(readings, store.load(readings.sparkSession)))
