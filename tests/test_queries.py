"""Compare each deterministic query with its reference SQL."""

import pytest

from coopwatch.queries import (
    features,
    features_sql,
    loading,
    loading_sql,
    logs,
    logs_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    loading.csv_header_check: loading_sql.CSV_HEADER_CHECK,
    loading.ingest_rejects: loading_sql.INGEST_REJECTS,
    loading.ingest_cell_profile: loading_sql.INGEST_CELL_PROFILE,
    loading.upsert_readings: loading_sql.UPSERT_READINGS,
    quality.clean_readings: quality_sql.CLEAN_READINGS,
    quality.cleaning_funnel: quality_sql.CLEANING_FUNNEL,
    quality.feature_null_profile: quality_sql.FEATURE_NULL_PROFILE,
    quality.repeated_reading_ids: quality_sql.REPEATED_READING_IDS,
    quality.sensor_faults_by_module: quality_sql.SENSOR_FAULTS_BY_MODULE,
    quality.late_readings: quality_sql.LATE_READINGS,
    quality.resent_readings: quality_sql.RESENT_READINGS,
    quality.stuck_sensor_days: quality_sql.STUCK_SENSOR_DAYS,
    quality.module_silences: quality_sql.MODULE_SILENCES,
    features.series_features: features_sql.SERIES_FEATURES,
    features.module_features: features_sql.MODULE_FEATURES,
    features.refresh_features: features_sql.REFRESHED_FEATURES,
    features.prepare_zscores: features_sql.PREPARED_ZSCORES,
    features.scaler_fit: features_sql.FITTED_SCALER,
    features.scaler_fit_clipped: features_sql.CLIPPED_SCALER,
    features.module_scalers: features_sql.MODULE_SCALERS,
    features.scaler_apply: features_sql.DEPLOYED_ZSCORES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.zscore_describe: features_sql.ZSCORE_STATISTICS,
    scoring.forest_score: scoring_sql.ARCHIVE_SCORES,
    scoring.score_readings: scoring_sql.SCORED_READINGS,
    scoring.daily_anomaly_rate: scoring_sql.DAILY_ANOMALY_RATE,
    scoring.contamination_thresholds: scoring_sql.CONTAMINATION_THRESHOLDS,
    scoring.module_thresholds: scoring_sql.MODULE_THRESHOLDS,
    scoring.compare_models: scoring_sql.MODEL_COMPARISON,
    scoring.live_vs_batch_scores: scoring_sql.LIVE_VS_BATCH_SCORES,
    reports.anomaly_summary: reports_sql.ANOMALY_SUMMARY,
    reports.sensor_stats_by_class: reports_sql.SENSOR_STATS_BY_CLASS,
    reports.score_stats_by_class: reports_sql.SCORE_STATS_BY_CLASS,
    reports.top_anomalies: reports_sql.TOP_ANOMALIES,
    reports.first_anomalies: reports_sql.FIRST_ANOMALIES,
    reports.anomalies_by_module: reports_sql.ANOMALIES_BY_MODULE,
    reports.anomalies_by_hour: reports_sql.ANOMALIES_BY_HOUR,
    reports.feature_deviation: reports_sql.FEATURE_DEVIATION,
    reports.anomaly_top_feature: reports_sql.ANOMALY_TOP_FEATURE,
    reports.anomaly_episodes: reports_sql.ANOMALY_EPISODES,
    reports.class_counts: reports_sql.CLASS_COUNTS,
    reports.score_histogram: reports_sql.SCORE_HISTOGRAM,
    reports.top_modules: reports_sql.TOP_MODULES,
    reports.box_stats: reports_sql.BOX_STATS,
    reports.box_outliers: reports_sql.BOX_OUTLIERS,
    reports.labelled_series: reports_sql.LABELLED_SERIES,
    logs.append_anomalies: logs_sql.APPENDED_ANOMALIES,
    logs.upsert_anomalies: logs_sql.MERGED_ANOMALIES,
    logs.dedupe_alert_log: logs_sql.DEDUPLICATED_ALERTS,
    logs.reconcile_anomaly_logs: logs_sql.RECONCILED_LOGS,
    logs.alert_delay: logs_sql.ALERT_DELAY,
    logs.alert_backfill: logs_sql.ALERT_BACKFILL,
    logs.poll_cycle_metrics: logs_sql.POLL_CYCLE_METRICS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, STATEMENTS[query])
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)


def test_resumed_alerts_match_reference_sql_except_detection_timestamp(spark, data_dir):
    alerts = logs.monitor_resume(spark, data_dir).toArrow()
    assert len(alerts) > 0 and alerts["detectado_en"].null_count == 0
    assert_same_rows(
        alerts.drop_columns("detectado_en"), run_sql(data_dir, logs_sql.RESUMED_ALERTS)
    )
