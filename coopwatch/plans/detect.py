"""Training job: fit an isolation forest on the prepared history and score every reading."""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coopwatch.operators.cleaning import standardize_readings
from coopwatch.operators.features import attach_to_readings
from coopwatch.operators.forest import ForestSettings, Model, train
from coopwatch.operators.reports import get_earliest_anomalies, summarize_results
from coopwatch.operators.scaling import Scaler
from coopwatch.plans.prepare import RAW_SENSORS, TRAINING_TABLE_SCHEMA, Prepared
from coopwatch.runtime import materialize, run_concurrently
from coopwatch.schema import (
    READING_HASH,
    ROW_KEY,
    SCORED_READINGS_SCHEMA,
    SERIES_ORDER,
    PREDICTION_SCHEMA,
)
from coopwatch.sources import files
from coopwatch.sources.csv_files import read_typed, write_csv
from coopwatch.sources.log_tables import log_anomalies
from coopwatch.sources.models import ModelStore
from coopwatch.sources.tables import Table

logger = logging.getLogger(__name__)

RESULTS_FILE_SCHEMA = {**SCORED_READINGS_SCHEMA, READING_HASH: "bigint"}


@dataclass(frozen=True)
class DetectionOutput:
    """Paths and readers for the output directory of :func:`detect`."""

    folder: str

    @property
    def models(self) -> ModelStore:
        return ModelStore(f"{self.folder}/models")

    @property
    def results_path(self) -> str:
        return f"{self.folder}/results"

    def summary_path(self, name: str) -> str:
        return f"{self.folder}/summary/{name}"

    def results(self, spark: SparkSession) -> DataFrame:
        return read_typed(spark, self.results_path, RESULTS_FILE_SCHEMA)


def detect(
    spark: SparkSession,
    readings_table: Table,
    prepared_dir: str,
    output_dir: str,
    anomaly_table: Table,
    settings: ForestSettings = ForestSettings(),
    *,
    compress: bool = True,
) -> tuple[Model, DataFrame]:
    """Train on the z-scores in ``prepared_dir``; return the saved model and the scored readings.

    Writes a new model version, a summary and the CSV results (gzipped if ``compress`` is set) to
    ``output_dir``, and appends flagged rows to ``anomaly_table``. ``readings_table`` is read only when the
    prepared Parquet table is missing, to join raw values to the CSV z-scores. Readings loaded after
    preparation do not affect the results.
    """
    prepared = Prepared(prepared_dir)
    output = DetectionOutput(output_dir)
    fit = partial(
        train,
        settings=settings,
        scaler=Scaler.identity(),
        per_module=prepared.settings(spark)["per_module"],
    )
    if files.has_data(spark, prepared.training_table.path):
        model, predictions = fit(
            prepared.training_table.read_as(spark, TRAINING_TABLE_SCHEMA),
            keep=[*ROW_KEY, *RAW_SENSORS],
        )
        results = predictions.withColumnsRenamed(RAW_SENSORS).select(
            *RESULTS_FILE_SCHEMA
        )
    else:
        model, predictions = fit(materialize(prepared.zscores(spark)), keep=ROW_KEY)
        readings = standardize_readings(readings_table.read(spark))
        results = materialize(
            attach_to_readings(predictions, readings, list(PREDICTION_SCHEMA)).select(
                *RESULTS_FILE_SCHEMA
            )
        )

    def write_summary() -> None:
        totals = materialize(summarize_results(results))
        write_csv(totals, output.summary_path("totals"))
        write_csv(
            get_earliest_anomalies(results, ties=SERIES_ORDER[1:]),
            output.summary_path("first_anomalies"),
        )
        metrics = dict(totals.collect())
        anomaly_pct = metrics["porcentaje_anomalias"]
        logger.info(
            "Scored %d readings: %.2f%% normal, %.2f%% anomalous",
            metrics["total"],
            100 - anomaly_pct,
            anomaly_pct,
        )

    saved_model, *_ = run_concurrently(
        spark,
        lambda: output.models.save(
            spark, replace(model, scaler=prepared.scaler(spark))
        ),
        lambda: write_csv(results, output.results_path, compress=compress),
        lambda: log_anomalies(results, anomaly_table, order=ROW_KEY),
        write_summary,
    )
    return saved_model, results
