"""End-to-end pipeline: load, prepare, train and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coopwatch.functions.parsing import TIME_FORMAT
from coopwatch.operators.forest import ForestSettings
from coopwatch.operators.reports import rank_modules
from coopwatch.plans.detect import DetectionOutput, detect
from coopwatch.plans.load import load_export
from coopwatch.plans.prepare import Prepared, prepare
from coopwatch.plans.report import write_report
from coopwatch.sources.csv_files import write_csv
from coopwatch.sources.tables import FolderTable

STAGES = ("load", "prepare", "detect", "report")


def analyse_export(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
    start_at: str = "load",
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Run all ``STAGES`` on a CSV export and rank the modules by their anomalies.

    Each stage reads only upstream output saved under ``output_dir``, so ``start_at`` can resume the run
    from any stage after a failure or a settings change. The ranking is also written to ``output_dir``.
    """
    readings_table = FolderTable(f"{output_dir}/readings")
    anomaly_table = FolderTable(f"{output_dir}/anomalies")
    prepared = Prepared(f"{output_dir}/prepared")
    detection_output = DetectionOutput(f"{output_dir}/detected")
    stages = STAGES[STAGES.index(start_at) :]

    if "load" in stages:
        load_export(spark, csv_path, readings_table, time_format=time_format)
    if "prepare" in stages:
        prepare(spark, readings_table, prepared.folder)
    if "detect" in stages:
        detect(
            spark,
            readings_table,
            prepared.folder,
            detection_output.folder,
            anomaly_table,
            settings,
        )
    write_report(
        spark,
        detection_output.results_path,
        prepared.zscores_path,
        f"{output_dir}/report",
    )

    results_by_module = detection_output.results(spark).groupBy("modulo")
    ranking = rank_modules(
        results_by_module.agg(
            F.count("*").alias("n_scored"), F.sum("anomalia").alias("cantidad")
        )
    )
    write_csv(ranking.orderBy("module_rank"), f"{output_dir}/module_ranking")
    return ranking
