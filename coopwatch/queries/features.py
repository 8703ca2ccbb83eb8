"""Feature engineering and scaling queries over the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from coopwatch.operators import scaling
from coopwatch.operators.features import history_features
from coopwatch.operators.ingest import parse_readings
from coopwatch.plans.feature_table import apply_incremental_load, build_feature_table
from coopwatch.plans.prepare import prepare
from coopwatch.runtime import materialize, run_concurrently, new_scratch_path
from coopwatch.schema import FEATURES_SCHEMA, FEATURES, SCALER_SCHEMA, ZSCORES_SCHEMA
from coopwatch.sources.catalog import read_table, table_path
from coopwatch.sources.models import ModelStore, load_scaler, save_scaler
from coopwatch.sources.tables import DatePartitionedTable, FolderTable


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven unscaled features, treating all modules as a single time series."""
    return history_features(read_table(spark, data_dir, "readings")).select(
        *FEATURES_SCHEMA
    )


def module_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven features per module, so moving averages and deltas never mix devices."""
    return history_features(
        read_table(spark, data_dir, "readings"), per_module=True
    ).select(*FEATURES_SCHEMA)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, then update only the date partitions affected by the export."""
    readings = read_table(spark, data_dir, "readings")
    readings_table = DatePartitionedTable(new_scratch_path(spark, "readings"))
    feature_table = DatePartitionedTable(new_scratch_path(spark, "features"))
    run_concurrently(
        spark,
        lambda: readings_table.append(readings),
        lambda: build_feature_table(readings, feature_table),
    )
    apply_incremental_load(
        parse_readings(read_table(spark, data_dir, "readings_csv")),
        readings_table,
        feature_table,
    )
    return feature_table.read_as(spark, FEATURES_SCHEMA)


def prepare_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return the z-scores that it wrote."""
    prepared = prepare(
        spark,
        FolderTable(table_path(data_dir, "readings")),
        new_scratch_path(spark, "prepared"),
    )
    return prepared.zscores(spark).select(*ZSCORES_SCHEMA)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the full history, then reload it and return its parameters."""
    path = new_scratch_path(spark, "scaler")
    save_scaler(spark, scaling.fit_scaler(series_features(spark, data_dir)), path)
    return load_scaler(spark, path).to_table(spark)


def scaler_fit_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a sigma-clipped scaler that is robust to outliers."""
    table = FolderTable(new_scratch_path(spark, "scaler"))
    table.overwrite(
        scaling.fit_clipped_scaler(_build_feature_matrix(spark, data_dir)).coalesce(1)
    )
    return table.read_as(spark, scaling.CLIPPED_SCALER_SCHEMA)


def module_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one scaler per module as a per-device baseline."""
    scalers = scaling.fit_scalers(module_features(spark, data_dir), ["modulo"])
    table = FolderTable(new_scratch_path(spark, "scalers"))
    table.overwrite(scaling.explode_scalers(scalers, ["modulo"]))
    return table.read_as(spark, {"modulo": "bigint", **SCALER_SCHEMA})


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features with the deployed scaler, without refitting it."""
    return (
        ModelStore(data_dir)
        .load_scaler(spark)
        .transform(series_features(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feature drift relative to the deployed scaler, as a retraining signal."""
    return scaling.compute_daily_drift(scaler_apply(spark, data_dir))


def zscore_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new scaler and compute exact z-score statistics per feature to validate the preparation."""
    return scaling.describe_features(_fit_and_standardize(spark, data_dir))


def zscore_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new scaler and estimate z-score quartiles per feature with a sketch, avoiding a second pass."""
    return scaling.approximate_feature_quartiles(_fit_and_standardize(spark, data_dir))


def _build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(series_features(spark, data_dir).select(*FEATURES))


def _fit_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _build_feature_matrix(spark, data_dir)
    return scaling.fit_scaler(features).transform(features)
