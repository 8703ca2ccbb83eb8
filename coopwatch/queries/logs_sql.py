"""SQL equivalents of the queries in :mod:`coopwatch.queries.logs`."""

from coopwatch.queries.common_sql import (
    ARCHIVED_RESULTS,
    BATCH_FEATURES,
    IS_VALID,
    LOG_READING_COLUMNS,
    SENSORS,
    STORED_READINGS,
    filter_complete_sql,
    derive_features_sql,
    format_columns,
    score_features_sql,
)

_CURSOR = "(SELECT coalesce(max(id_lectura), 0) FROM alert_log)"
_NAN_TO_NULL = "CASE WHEN NOT isnan({c}) THEN {c} END AS {c}"
_READING_COLUMNS = f"hora, modulo, {format_columns(_NAN_TO_NULL, SENSORS)}"

_NEW_ANOMALIES = f"""
    SELECT row_no, {LOG_READING_COLUMNS}, 1::TINYINT AS anomalia, anomaly_score::FLOAT AS anomaly_score
    FROM (SELECT * REPLACE (read_at AS hora) FROM ({ARCHIVED_RESULTS}) WHERE anomalia = 1)"""

APPENDED_ANOMALIES = f"""
    SELECT * FROM anomaly_log
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM anomaly_log) + row_number() OVER (ORDER BY row_no), * EXCLUDE (row_no)
    FROM ({_NEW_ANOMALIES})"""

MERGED_ANOMALIES = f"""
    WITH everything AS (
        SELECT id, row_no, {_READING_COLUMNS}, anomalia, {format_columns(_NAN_TO_NULL, "anomaly_score")}
        FROM (FROM anomaly_log UNION ALL BY NAME ({_NEW_ANOMALIES})))
    SELECT min(id) OVER reading AS logged_id, * EXCLUDE (id, row_no) FROM everything
    WINDOW reading AS (PARTITION BY hora, modulo, {SENSORS})
    QUALIFY row_number() OVER (reading ORDER BY row_no DESC NULLS LAST, id DESC) = 1"""

DEDUPLICATED_ALERTS = """
    SELECT *, count(*) OVER (PARTITION BY id_lectura) AS n_copies FROM alert_log WHERE id_lectura IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY id_lectura)
    UNION ALL
    SELECT *, 1 FROM alert_log WHERE id_lectura IS NULL"""

RECONCILED_LOGS = f"""
    WITH batch AS (SELECT {_READING_COLUMNS} FROM anomaly_log), live AS (SELECT {_READING_COLUMNS} FROM alert_log),
    found AS (
        SELECT *, 'both' AS place FROM (FROM batch INTERSECT FROM live)
        UNION ALL SELECT *, 'batch' FROM (FROM batch EXCEPT FROM live)
        UNION ALL SELECT *, 'live' FROM (FROM live EXCEPT FROM batch))
    SELECT modulo, count(*) FILTER (place = 'both') AS n_both, count(*) FILTER (place = 'batch') AS n_batch_only,
           count(*) FILTER (place = 'live') AS n_live_only
    FROM found WHERE hora IS NOT NULL AND modulo IS NOT NULL GROUP BY modulo"""

ALERT_DELAY = """
    WITH delays AS (
        SELECT detectado_en::DATE AS dia, (epoch_us(detectado_en) - epoch_us(hora)) / 1e6 AS delay FROM alert_log
        WHERE id_lectura IS NOT NULL AND hora IS NOT NULL AND detectado_en IS NOT NULL
        QUALIFY id = min(id) OVER (PARTITION BY id_lectura))
    SELECT dia, count(*) AS n_alerts, min(delay) AS min_seconds, median(delay) AS median_seconds,
           max(delay) AS max_seconds
    FROM delays GROUP BY dia"""

ALERT_BACKFILL = f"""
    SELECT id_lectura,
           CASE WHEN flagged AND logged > 0 THEN 'confirmed' WHEN flagged THEN 'missed' ELSE 'withdrawn' END AS status,
           coalesce(logged, 0) AS n_logged, lowest AS anomaly_score
    FROM (SELECT id_lectura, bool_or(anomalia = 1) AS flagged, min(anomaly_score) AS lowest
          FROM ({score_features_sql(BATCH_FEATURES)}) GROUP BY ALL)
    FULL JOIN (SELECT id_lectura, count(*) AS logged FROM alert_log GROUP BY ALL) USING (id_lectura)
    WHERE id_lectura <= {_CURSOR} AND (flagged OR logged > 0)"""


def _cycle_rows_sql(cursor: str) -> str:
    """Build SQL for the rows read by each polling cycle, with ``cycle_no`` and ``is_new``."""
    return f"""
        WITH ids AS (
            SELECT id_lectura, row_number() OVER (ORDER BY id_lectura) AS place
            FROM (SELECT DISTINCT id_lectura FROM readings)),
        cycles AS (
            SELECT (place - (SELECT min(place) FROM ids WHERE id_lectura > {cursor})) // 5000 + 1 AS cycle_no,
                   min(place) AS first_place, max(place) AS last_place
            FROM ids WHERE id_lectura > {cursor} GROUP BY cycle_no)
        SELECT stored.*, cycle_no, place >= first_place AS is_new, row_number() OVER () AS tie
        FROM ({STORED_READINGS}) stored JOIN ids USING (id_lectura)
        JOIN cycles ON place BETWEEN first_place - 50 AND last_place"""


def _polled_scores_sql(cursor: str) -> str:
    features = derive_features_sql(
        f"SELECT * FROM ({_cycle_rows_sql(cursor)}) WHERE {IS_VALID}", "cycle_no", "0"
    )
    return score_features_sql(
        filter_complete_sql(
            f"SELECT * FROM ({features}) WHERE is_new", keep="cycle_no,"
        )
    )


# Excludes detectado_en, which is a wall-clock timestamp.
RESUMED_ALERTS = f"""
    SELECT id_lectura, {LOG_READING_COLUMNS}, anomaly_score::FLOAT AS anomaly_score
    FROM ({_polled_scores_sql(_CURSOR)}) WHERE anomalia = 1"""

POLL_CYCLE_METRICS = f"""
    SELECT cycle_no, first_id, last_id, n_read, n_context, coalesce(scored, 0) AS n_scored,
           coalesce(flagged, 0) AS n_flagged
    FROM (SELECT cycle_no, min(id_lectura) FILTER (is_new) AS first_id, max(id_lectura) AS last_id,
                 count(*) FILTER (is_new) AS n_read, count(*) FILTER (NOT is_new) AS n_context
          FROM ({_cycle_rows_sql("0")}) GROUP BY cycle_no)
    LEFT JOIN (SELECT cycle_no, count(*) AS scored, count(*) FILTER (anomalia = 1) AS flagged
               FROM ({_polled_scores_sql("0")}) GROUP BY cycle_no) USING (cycle_no)"""
