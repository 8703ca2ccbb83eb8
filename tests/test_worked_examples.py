"""Test analyses on small synthetic datasets against hand-calculated results."""

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np

from coopwatch.operators import evaluation, logs, reports
from coopwatch.operators.forest import Forest, Model
from coopwatch.operators.ingest import profile_cells
from coopwatch.operators.scaling import Scaler, compute_daily_drift
from coopwatch.schema import (
    ALERT_LOG_SCHEMA,
    ANOMALY_LOG_SCHEMA,
    NODES_SCHEMA,
    READINGS_SCHEMA,
    SCORED_READINGS_SCHEMA,
    ZSCORES_SCHEMA,
)
from tests.samples import START, table
from tests.support import assert_same_rows

NEXT_DAY = START + timedelta(days=1)
SENSOR_VALUES = (25.0, 50.0, 1.0, 2.0, 3.0)

# A single tree that splits on the first feature. The path length is 1 for values above 2, 2 for values in (1, 2],
# and 3 otherwise. With max_samples=2 the expected path length is 1, so the raw scores are -1/2, -1/4 and -1/8.
TREE_NODES = [
    (1, 0, 2.0),
    (2, 0, 1.0),
    (3, -1, 0.0),
    (4, 0, 0.0),
    (5, -1, 0.0),
    (8, -1, 0.0),
    (9, -1, 0.0),
]
FOREST = Forest(
    dict(
        zip(NODES_SCHEMA, map(np.array, zip(*((0, *node, 1) for node in TREE_NODES))))
    ),
    max_samples=2,
)
MODEL = Model(Scaler.identity(), FOREST, score_offset=-0.3, contamination=0.005)


def features(spark, rows):
    """Build a features DataFrame from (module, timestamp, first feature value) tuples."""
    return table(
        spark,
        [(1, module, ts, value, *[0.0] * 10) for module, ts, value in rows],
        ZSCORES_SCHEMA,
    )


def make_sample_features(spark):
    values = [(1, 3.0), (1, 1.5), (1, 0.0), (2, 1.5), (2, 1.5)]
    return features(spark, [(module, START, value) for module, value in values])


def make_scored_readings(spark, rows):
    """Build a scored readings DataFrame from (reading ID, module, timestamp, score) tuples."""
    return table(
        spark,
        [(*keys, *SENSOR_VALUES, int(score < 0), score) for *keys, score in rows],
        SCORED_READINGS_SCHEMA,
    )


def alerts(spark, rows):
    """Build an alert log DataFrame with sequential IDs from (reading ID, timestamp, module, detection time) tuples."""
    alert_rows = [
        (alert_id, *row[:3], *SENSOR_VALUES, -0.1, row[3])
        for alert_id, row in enumerate(rows)
    ]
    return table(spark, alert_rows, ALERT_LOG_SCHEMA)


def test_profile_counts_parsed_missing_and_malformed_values(spark):
    rows = [
        [cell] * len(READINGS_SCHEMA)
        for cell in ("7", " 2.5", "N/A", None, "1d", "2025-03-09 01:00:00")
    ]
    profile_df = profile_cells(
        table(spark, rows, dict.fromkeys(READINGS_SCHEMA, "string"))
    )
    key_column_counts = [
        ("id_lectura", 1, 2, 3),
        ("modulo", 1, 2, 3),
        ("hora", 1, 2, 3),
    ]
    assert_same_rows(
        profile_df,
        key_column_counts + [(sensor, 2, 2, 2) for sensor in list(READINGS_SCHEMA)[3:]],
    )


def test_daily_drift(spark):
    drift_df = compute_daily_drift(
        features(spark, [(1, START, 3.0), (2, START, -1.0), (1, NEXT_DAY, -4.0)])
    )
    expected = [
        (START.date(), "temperatura", 2, 1.0, 2.0, 2.0),
        (NEXT_DAY.date(), "temperatura", 1, -4.0, 0.0, 4.0),
    ]
    assert_same_rows(drift_df.filter("mean_abs_z > 0"), expected)


def test_thresholds_interpolate_between_lowest_scores(spark):
    result_df = evaluation.recalibrate(
        make_sample_features(spark), MODEL, per_mille=(50, 250, 875)
    )
    assert_same_rows(
        result_df, [(50, 5, -0.45, 1), (250, 5, -0.25, 1), (875, 5, -0.1875, 4)]
    )


def test_scores_equal_to_module_threshold_are_not_flagged(spark):
    result_df = evaluation.offsets_by_module(
        make_sample_features(spark), MODEL, contamination=0.25
    )
    assert_same_rows(result_df, [(1, 3, -0.375, 1, 1), (2, 2, -0.25, 0, 0)])


def test_models_are_compared_per_module(spark):
    result_df = evaluation.compare_by_module(
        make_sample_features(spark), MODEL, replace(MODEL, score_offset=-0.2)
    )
    assert_same_rows(result_df, [(1, 3, 1, 0, 1, 0.1), (2, 2, 0, 0, 2, 0.1)])


def test_daily_anomaly_rate(spark):
    rows = [
        *((1, 7, START, score) for score in (-0.2, 0.0, 0.1, 0.3)),
        (2, 7, NEXT_DAY, 0.4),
    ]
    expected = [
        (7, START.date(), 4, 1, 25.0, -0.2),
        (7, NEXT_DAY.date(), 1, 0, 0.0, 0.4),
    ]
    assert_same_rows(evaluation.daily_rate(make_scored_readings(spark, rows)), expected)


def test_live_and_batch_predictions_are_joined_on_reading_id(spark):
    live_df = make_scored_readings(
        spark,
        [
            (reading_id, 7, START, score)
            for reading_id, score in [(1, -0.1), (1, -0.3), (2, 0.1), (3, -0.2)]
        ],
    )
    batch_df = make_scored_readings(
        spark,
        [
            (reading_id, 7, START, score)
            for reading_id, score in [(1, -0.2), (2, -0.4), (4, 0.5)]
        ],
    )
    expected = [
        (1, -0.2, -0.3, "both"),
        (2, -0.4, 0.1, "batch"),
        (3, None, -0.2, "live"),
    ]
    assert_same_rows(evaluation.compare_live_with_batch(live_df, batch_df), expected)


def test_logs_are_reconciled_by_distinct_reading(spark):
    readings = [(START, "7"), (START, "7"), (NEXT_DAY, "7"), (None, "7")]
    anomalies_df = table(
        spark,
        [(1, *reading, *SENSOR_VALUES, 1, -0.5) for reading in readings],
        ANOMALY_LOG_SCHEMA,
    )
    alerts_df = alerts(spark, [(1, START, "7", START), (2, START, "8", START)])
    assert_same_rows(
        logs.reconcile_logs(anomalies_df, alerts_df), [("7", 1, 1, 0), ("8", 0, 0, 1)]
    )


def test_latency_uses_first_alert_per_reading(spark):
    delays = [(1, 10), (1, 500), (2, -4), (3, 30), (4, 7200)]
    alerts_df = alerts(
        spark,
        [
            (reading_id, START, "7", START + timedelta(seconds=delay))
            for reading_id, delay in delays
        ],
    )
    assert_same_rows(
        logs.compute_daily_alert_latency(alerts_df),
        [(START.date(), 4, -4.0, 20.0, 7200.0)],
    )


def test_backfill_stops_at_last_alerted_id(spark):
    alerts_df = alerts(
        spark, [(reading_id, START, "7", START) for reading_id in (1, 1, 3, 5)]
    )
    rescored_df = make_scored_readings(
        spark,
        [
            (n, 7, START, score)
            for n, score in [(1, -0.1), (2, -0.2), (3, 0.3), (4, 0.4), (6, -0.6)]
        ],
    )
    expected = [
        (1, "confirmed", 2, -0.1),
        (2, "missed", 0, -0.2),
        (3, "withdrawn", 1, 0.3),
        (5, "withdrawn", 1, None),
    ]
    assert_same_rows(logs.audit_alerts(alerts_df, rescored_df), expected)


def test_hourly_counts_and_earliest_anomalies_skip_malformed_timestamps(spark):
    timestamps = [
        "2025-03-09 02:30:00",
        "2025-03-08 02:59:59",
        "2025-03-08 02:59:59",
        "2025-03-08 23:00:00",
        "noon",
    ]
    rows = [(i, 10 - i, ts, "1", -0.5) for i, ts in enumerate(timestamps)] + [
        (9, 1, timestamps[1], "0", 0.5)
    ]
    schema = {
        "row_no": "bigint",
        "modulo": "bigint",
        "hora": "string",
        "anomalia": "string",
        "anomaly_score": "double",
    }
    result_df = reports.conform_results(table(spark, rows, schema))
    assert_same_rows(reports.count_by_hour(result_df), [(2, 3), (23, 1)])
    tied_ts = datetime(2025, 3, 8, 2, 59, 59)
    assert_same_rows(
        reports.get_earliest_anomalies(result_df, limit=2),
        [(1, tied_ts, 9, -0.5), (2, tied_ts, 8, -0.5)],
    )
