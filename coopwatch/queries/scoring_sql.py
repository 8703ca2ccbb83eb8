"""SQL equivalents of the queries in :mod:`coopwatch.queries.scoring`."""

from coopwatch.queries.common_sql import (
    BATCH_FEATURES,
    DEPLOYED_MODEL_ID,
    FEATURES,
    KEYS,
    PREVIOUS_MODEL_ID,
    SENSORS,
    format_columns,
    live_features_sql,
    score_features_sql,
    score_with_forest_sql,
)

_SCORED = score_features_sql(BATCH_FEATURES)
_COMPLETE_ARCHIVE = f"SELECT * FROM zscore_archive WHERE {format_columns('isfinite({c})', FEATURES, ' AND ')}"

ARCHIVE_SCORES = f"""
    SELECT row_no, mean_path, raw_score, anomaly_score, anomalia
    FROM ({score_with_forest_sql(_COMPLETE_ARCHIVE, f"[{FEATURES}]", DEPLOYED_MODEL_ID)})"""

SCORED_READINGS = f"SELECT {KEYS}, {SENSORS}, anomalia, anomaly_score FROM ({_SCORED})"

DAILY_ANOMALY_RATE = f"""
    SELECT modulo, hora::DATE AS dia, count(*) AS n_scored, sum(anomalia)::BIGINT AS cantidad,
           100 * sum(anomalia) / count(*) AS porcentaje, min(anomaly_score) AS lowest_score
    FROM ({_SCORED}) GROUP BY ALL"""

CONTAMINATION_THRESHOLDS = f"""
    WITH scores AS MATERIALIZED (SELECT raw_score FROM ({_SCORED})),
    offsets AS (
        SELECT unnest([1, 5, 10, 20, 50]) AS per_mille, count(*) AS n_scored,
               unnest(quantile_cont(raw_score, [0.001, 0.005, 0.01, 0.02, 0.05])) AS score_offset
        FROM scores HAVING count(*) > 0)
    SELECT *, (SELECT count(*) FROM scores WHERE raw_score < score_offset) AS n_flagged FROM offsets"""

MODULE_THRESHOLDS = f"""
    SELECT modulo, count(*) AS n_scored, module_offset,
           count(*) FILTER (raw_score < module_offset) AS n_flagged_own,
           count(*) FILTER (anomalia = 1) AS n_flagged_shared
    FROM (SELECT *, quantile_cont(raw_score, 0.005) OVER (PARTITION BY modulo) AS module_offset FROM ({_SCORED}))
    GROUP BY modulo, module_offset"""

_PREVIOUS_MODEL_SCORES = f"SELECT {KEYS}, {FEATURES}, anomaly_score AS before FROM ({score_features_sql(BATCH_FEATURES, PREVIOUS_MODEL_ID)})"

MODEL_COMPARISON = f"""
    SELECT modulo, count(*) AS n_scored,
           count(*) FILTER (anomaly_score < 0 AND before < 0) AS n_both,
           count(*) FILTER (anomaly_score < 0 AND before >= 0) AS n_deployed_only,
           count(*) FILTER (anomaly_score >= 0 AND before < 0) AS n_previous_only,
           avg(abs(anomaly_score - before)) AS mean_abs_change
    FROM ({score_features_sql(_PREVIOUS_MODEL_SCORES)}) GROUP BY modulo"""

LIVE_VS_BATCH_SCORES = f"""
    SELECT id_lectura, batch_score, live_score,
           CASE WHEN batch_score < 0 AND live_score < 0 THEN 'both'
                WHEN live_score < 0 THEN 'live' ELSE 'batch' END AS flagged_by
    FROM (SELECT id_lectura, min(anomaly_score) AS batch_score FROM ({_SCORED}) GROUP BY ALL)
    FULL JOIN (SELECT id_lectura, min(anomaly_score) AS live_score FROM ({score_features_sql(live_features_sql())}) GROUP BY ALL)
    USING (id_lectura)
    WHERE batch_score < 0 OR live_score < 0"""
