import csv
import gzip
import logging
import math
import shutil
from pathlib import Path

import pytest

from coopwatch.cli import main
from coopwatch.operators.reports import conform_results
from coopwatch.plans.detect import DetectionOutput, detect
from coopwatch.plans.end_to_end import analyse_export
from coopwatch.plans.log_upkeep import merge_into_anomaly_log, deduplicate_alert_log
from coopwatch.plans.prepare import prepare
from coopwatch.plans.training import score_history
from coopwatch.schema import (
    ALERT_LOG_SCHEMA,
    ANOMALY_LOG_SCHEMA,
    FEATURES,
    READINGS_SCHEMA,
    SCORED_READINGS_SCHEMA,
    TABLE_SCHEMAS,
)
from coopwatch.sources.catalog import read_table
from coopwatch.sources.tables import FolderTable
from tests import brute_force
from tests.samples import START, Reading, make_dirty_readings, table
from tests.support import assert_same_rows

READINGS_SAMPLE = make_dirty_readings(700)
FEATURE_SAMPLE = brute_force.history_features(READINGS_SAMPLE)
N_FLAGGED = math.ceil(0.005 * (len(FEATURE_SAMPLE) - 1))


def read_csv_records(directory) -> list[dict]:
    """Read the records of a CSV directory in file order without Spark, as an external consumer would."""
    parts = sorted(Path(directory).glob("*.csv"))
    return [
        row
        for part in parts
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]


def assert_gzipped_copy(compressed_dir, uncompressed_dir) -> None:
    """Assert that both directories hold the same CSV records and that the gzipped files are less than half the size."""
    parts = [
        part.read_bytes() for part in sorted(Path(compressed_dir).glob("*.csv.gz"))
    ]
    texts = [gzip.decompress(part).decode() for part in parts]
    assert [
        row for text in texts for row in csv.DictReader(text.splitlines())
    ] == read_csv_records(uncompressed_dir)
    assert 2 * sum(map(len, parts)) < sum(map(len, texts))


def write_readings_table(spark, tmp_path, readings) -> FolderTable:
    readings_table = FolderTable(str(tmp_path / "readings"))
    readings_table.append(
        table(spark, readings).toDF(*(f" {name.title()}" for name in READINGS_SCHEMA))
    )
    return readings_table


@pytest.fixture
def export(tmp_path) -> str:
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows([READINGS_SCHEMA, *READINGS_SAMPLE])
    return str(tmp_path / "export.csv")


def test_preparation_and_training(spark, tmp_path):
    readings = write_readings_table(spark, tmp_path, READINGS_SAMPLE)
    anomalies = FolderTable(str(tmp_path / "anomalies"))
    prepared = prepare(spark, readings, str(tmp_path / "prepared"))
    funnel = read_csv_records(prepared.profile_path("cleaning_funnel"))
    assert (funnel[0]["n_rows"], funnel[3]["n_rows"]) == (
        str(len(READINGS_SAMPLE)),
        str(len(FEATURE_SAMPLE)),
    )
    assert len(read_csv_records(prepared.profile_path("null_profile"))) == 12
    assert [
        float(row["mean"])
        for row in read_csv_records(prepared.profile_path("zscore_statistics"))
    ] == [0] * 11

    write_readings_table(spark, tmp_path, [Reading(12345)])
    detection_output = DetectionOutput(str(tmp_path / "detected"))
    detect(
        spark,
        FolderTable("not read"),
        prepared.folder,
        detection_output.folder,
        anomalies,
    )
    results_df = detection_output.results(spark).select(*SCORED_READINGS_SCHEMA)
    assert_same_rows(
        results_df.drop("anomalia", "anomaly_score"),
        [row[:8] for row in FEATURE_SAMPLE],
    )
    assert_same_rows(
        results_df,
        score_history(
            table(spark, READINGS_SAMPLE), detection_output.models.load(spark)
        ),
    )
    assert dict(anomalies.read(spark).dtypes) == ANOMALY_LOG_SCHEMA
    assert (
        results_df.filter("anomalia = 1").count()
        == anomalies.read(spark).count()
        == N_FLAGGED
    )
    assert (
        len(read_csv_records(detection_output.summary_path("first_anomalies")))
        == N_FLAGGED
    )

    shutil.copytree(
        prepared.folder,
        tmp_path / "csv only",
        ignore=shutil.ignore_patterns("training"),
    )
    _, joined_df = detect(
        spark, readings, str(tmp_path / "csv only"), str(tmp_path / "joined"), anomalies
    )
    assert_same_rows(joined_df.select(*SCORED_READINGS_SCHEMA), results_df)


def test_zscore_compression_is_lossless(spark, tmp_path):
    readings = write_readings_table(spark, tmp_path, READINGS_SAMPLE)
    compressed = prepare(spark, readings, str(tmp_path / "packed"), profile=False)
    uncompressed = prepare(
        spark, readings, str(tmp_path / "plain"), profile=False, compress=False
    )
    assert_gzipped_copy(compressed.zscores_path, uncompressed.zscores_path)
    assert compressed.zscores(spark).collect() == uncompressed.zscores(spark).collect()


def test_results_compression_is_lossless(spark, tmp_path):
    readings = write_readings_table(spark, tmp_path, READINGS_SAMPLE)
    anomalies = FolderTable(str(tmp_path / "anomalies"))
    prepared = prepare(spark, readings, str(tmp_path / "prepared"), profile=False)
    compressed = DetectionOutput(str(tmp_path / "packed"))
    uncompressed = DetectionOutput(str(tmp_path / "plain"))
    detect(spark, readings, prepared.folder, compressed.folder, anomalies)
    detect(
        spark, readings, prepared.folder, uncompressed.folder, anomalies, compress=False
    )
    assert_gzipped_copy(compressed.results_path, uncompressed.results_path)
    assert compressed.results(spark).collect() == uncompressed.results(spark).collect()


@pytest.mark.parametrize(
    "readings",
    [[Reading(1, co=-1.0), Reading(2, co=-1.0)], [Reading(1)]],
    ids=["invalid", "one"],
)
def test_prepare_raises_without_complete_feature_rows(spark, tmp_path, readings):
    with pytest.raises(ValueError, match="no complete feature row"):
        prepare(
            spark,
            write_readings_table(spark, tmp_path, readings),
            str(tmp_path / "prepared"),
        )
    assert not (tmp_path / "prepared").exists()


def test_train_and_report_accept_zscore_file_without_key_columns(spark, tmp_path):
    with open(tmp_path / "zscores.csv", "w", newline="") as file:
        csv.writer(file).writerows([FEATURES, *(row[3:] for row in FEATURE_SAMPLE)])
    main(["train", f"{tmp_path}/zscores.csv", f"{tmp_path}/trained"])
    main(
        [
            "report",
            f"{tmp_path}/trained/results",
            f"{tmp_path}/zscores.csv",
            f"{tmp_path}/report",
        ]
    )
    counts = [
        int(row["cantidad"])
        for row in read_csv_records(tmp_path / "report/class_counts")
    ]
    assert counts == [len(FEATURE_SAMPLE) - N_FLAGGED, N_FLAGGED]
    assert len(read_csv_records(tmp_path / "report/feature_deviation")) == 11


def test_export_analysis_runs_end_to_end_and_resumes_from_detect_stage(
    spark, tmp_path, export
):
    ranking = (
        analyse_export(spark, export, str(tmp_path / "out"))
        .orderBy("module_rank")
        .collect()
    )
    assert ranking == sorted(ranking, key=lambda row: (-row.cantidad, row.modulo))
    assert sum(row.n_scored for row in ranking) == len(FEATURE_SAMPLE)
    assert sum(row.cantidad for row in ranking) == N_FLAGGED
    assert [
        int(row["modulo"]) for row in read_csv_records(tmp_path / "out/module_ranking")
    ] == [row.modulo for row in ranking]
    anomalies_by_module = read_csv_records(tmp_path / "out/report/anomalies_by_module")
    reported_counts = [
        (int(row["modulo"]), int(row["cantidad"])) for row in anomalies_by_module
    ]
    assert reported_counts == [
        (row.modulo, row.cantidad) for row in ranking if row.cantidad
    ]
    assert len(read_csv_records(tmp_path / "out/report/feature_deviation")) == 11
    assert_same_rows(
        analyse_export(
            spark, "not read again", str(tmp_path / "out"), start_at="detect"
        ),
        ranking,
    )


def test_anomaly_log_merge_is_idempotent(spark, tmp_path):
    anomaly_log = FolderTable(str(tmp_path / "log"))
    existing_rows = [
        (log_id, None, "7", 25.0, math.nan, None, 1.0, 1.0, 1, -log_id / 8)
        for log_id in (3, 5)
    ]
    anomaly_log.append(table(spark, existing_rows, ANOMALY_LOG_SCHEMA))
    archive_rows = [
        (module, 1, module, "?", 25.0, None, math.nan, 1.0, 1.0, "1", None)
        for module in (7, 8)
    ]
    results_df = conform_results(
        table(spark, archive_rows, TABLE_SCHEMAS["scored_archive"])
    )
    merged_df = merge_into_anomaly_log(results_df, anomaly_log).select(
        "logged_id", "modulo", "anomaly_score"
    )
    assert_same_rows(merged_df, [(3, "7", None), (None, "8", None)])
    merge_into_anomaly_log(results_df, anomaly_log)
    assert_same_rows(
        anomaly_log.read(spark).select("id", "modulo", "anomaly_score"),
        [(3, "7", None), (6, "8", None)],
    )


def test_alert_dedup_keeps_first_per_reading_and_all_with_null_reading_id(
    spark, tmp_path
):
    alert_log = FolderTable(str(tmp_path / "log"))
    id_pairs = [(1, 50), (2, None), (3, 50), (4, None), (5, 40)]
    alert_log.append(
        table(
            spark,
            [(*pair, START, "1", *[float(pair[0])] * 6, START) for pair in id_pairs],
            ALERT_LOG_SCHEMA,
        )
    )
    assert_same_rows(
        deduplicate_alert_log(spark, alert_log).select("id", "n_copies"),
        [(1, 2), (2, 1), (4, 1), (5, 1)],
    )
    assert_same_rows(
        alert_log.read(spark).select("id", "co"),
        [(alert_id, float(alert_id)) for alert_id in (1, 2, 4, 5)],
    )
