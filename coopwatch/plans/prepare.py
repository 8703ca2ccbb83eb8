"""Preparation job: compute standardized features and their scaler from stored readings."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coopwatch.operators.cleaning import standardize_readings
from coopwatch.operators.features import (
    cleaning_counts,
    cleaning_funnel,
    derive_features,
    drop_incomplete,
    null_profile,
)
from coopwatch.operators.scaling import Scaler, describe_features, fit_scaler
from coopwatch.runtime import materialize, run_concurrently
from coopwatch.schema import READING_HASH, SENSORS, ZSCORES_SCHEMA
from coopwatch.sources import files
from coopwatch.sources.csv_files import read_typed, write_csv
from coopwatch.sources.models import load_scaler, save_scaler
from coopwatch.sources.tables import FolderTable, Table

logger = logging.getLogger(__name__)

# Ids are not unique, so each row also includes a hash for joining back to its source reading.
ZSCORE_FILE_SCHEMA = {**ZSCORES_SCHEMA, READING_HASH: "bigint"}

# The training table also stores the raw sensor values to avoid a join back to the readings.
RAW_SENSORS = {f"raw_{name}": name for name in SENSORS}
TRAINING_TABLE_SCHEMA = {**ZSCORE_FILE_SCHEMA, **dict.fromkeys(RAW_SENSORS, "double")}


@dataclass(frozen=True)
class Prepared:
    """Paths and readers for the output directory of :func:`prepare`."""

    folder: str

    @property
    def zscores_path(self) -> str:
        return f"{self.folder}/zscores"

    @property
    def training_table(self) -> FolderTable:
        return FolderTable(f"{self.folder}/training")

    @property
    def scaler_path(self) -> str:
        return f"{self.folder}/scaler"

    @property
    def settings_path(self) -> str:
        return f"{self.folder}/settings.json"

    def profile_path(self, name: str) -> str:
        return f"{self.folder}/profile/{name}"

    def zscores(self, spark: SparkSession) -> DataFrame:
        return read_typed(spark, self.zscores_path, ZSCORE_FILE_SCHEMA)

    def scaler(self, spark: SparkSession) -> Scaler:
        return load_scaler(spark, self.scaler_path)

    def settings(self, spark: SparkSession) -> dict[str, bool]:
        """Read the run's settings (``per_module``). They are written last and act as a success marker."""
        settings = files.read_json(spark, self.settings_path)
        if settings is None:
            raise FileNotFoundError(f"No finished preparation in {self.folder}")
        return settings


def prepare(
    spark: SparkSession,
    readings_table: Table,
    output_dir: str,
    *,
    per_module: bool = False,
    profile: bool = True,
    compress: bool = True,
) -> Prepared:
    """Clean the readings, derive and standardize their features, and save the z-scores and scaler.

    The z-scores are written as CSV (gzipped if ``compress`` is set) and as Parquet for the training
    job. With ``profile``, also writes row counts per cleaning stage, missing value counts per feature
    and z-score statistics. Raises ``ValueError`` before writing anything if a ``hora`` value is not a
    valid timestamp or no rows remain after cleaning.
    """
    readings = standardize_readings(
        readings_table.hold_still(readings_table.read(spark))
    )
    derived = materialize(derive_features(readings, per_module))
    features = drop_incomplete(derived)
    scaler = fit_scaler(features)
    features_with_raw = features.selectExpr(
        "*", *(f"{name} AS {alias}" for alias, name in RAW_SENSORS.items())
    )
    training_data = scaler.transform(features_with_raw).select(*TRAINING_TABLE_SCHEMA)
    zscores = training_data.select(*ZSCORE_FILE_SCHEMA)
    prepared = Prepared(output_dir)

    def write_counts() -> None:
        counts = materialize(cleaning_counts(readings, derived))
        write_csv(cleaning_funnel(counts), prepared.profile_path("cleaning_funnel"))
        write_csv(null_profile(counts), prepared.profile_path("null_profile"))

    def write_statistics() -> None:
        write_csv(
            describe_features(zscores), prepared.profile_path("zscore_statistics")
        )

    files.write_json(spark, prepared.settings_path, None)
    run_concurrently(
        spark,
        lambda: write_csv(zscores, prepared.zscores_path, compress=compress),
        lambda: prepared.training_table.overwrite(training_data),
        lambda: save_scaler(spark, scaler, prepared.scaler_path),
        *([write_counts, write_statistics] if profile else []),
    )
    files.write_json(spark, prepared.settings_path, {"per_module": per_module})
    logger.info("Prepared %d readings in %s", scaler.n_rows, output_dir)
    return prepared
