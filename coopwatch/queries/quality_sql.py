"""SQL equivalents of the queries in :mod:`coopwatch.queries.quality`."""

from coopwatch.queries.common_sql import (
    BATCH_FEATURES,
    FEATURES,
    IS_VALID,
    KEYS,
    SENSORS,
    ALL_SENSORS,
    STORED_READINGS,
    TIME_ORDER,
    derive_features_sql,
    distinct_valid_sql,
    format_columns,
)

CLEAN_READINGS = f"""
    SELECT row_number() OVER (ORDER BY {TIME_ORDER}) - 1 AS row_position, {KEYS}, {SENSORS}
    FROM ({distinct_valid_sql()})"""

CLEANING_FUNNEL = f"""
    SELECT 1 AS stage_no, 'loaded' AS stage, count(*) AS n_rows FROM readings
    UNION ALL SELECT 2, 'distinct', count(*) FROM (SELECT DISTINCT * FROM ({STORED_READINGS}))
    UNION ALL SELECT 3, 'valid', count(*) FROM ({distinct_valid_sql()})
    UNION ALL SELECT 4, 'complete', count(*) FROM ({BATCH_FEATURES})"""

FEATURE_NULL_PROFILE = f"""
    SELECT unnest([{format_columns("'{c}'", FEATURES)}]) AS feature, count(*) AS n_rows,
           unnest([{format_columns("count(*) FILTER (isfinite({c}::DOUBLE) IS NOT TRUE)", FEATURES)}]) AS n_missing
    FROM ({derive_features_sql(distinct_valid_sql())})
    UNION ALL
    SELECT 'o2', count(*), count(*) - count(o2) FROM (SELECT DISTINCT * FROM ({STORED_READINGS}))"""

REPEATED_READING_IDS = f"""
    SELECT id_lectura, count(*) AS n_rows, count(DISTINCT (modulo, hora, {ALL_SENSORS})) AS n_versions,
           count(DISTINCT modulo) AS n_modules, min(hora) AS first_hora, max(hora) AS last_hora
    FROM ({STORED_READINGS}) GROUP BY id_lectura HAVING count(*) > 1"""

SENSOR_FAULTS_BY_MODULE = f"""
    WITH ranges (variable, low, high) AS (
        VALUES ('temperatura', 15::DOUBLE, 45::DOUBLE), ('humedad', 0, 100), ('o2', '-inf', 'inf'),
               ('co', 0, 'inf'), ('co2', 0, 'inf'), ('nh3', 0, 'inf'))
    SELECT modulo, variable, count(*) - count(x) AS n_missing,
           count(*) FILTER (x < low) AS n_low, count(*) FILTER (x > high) AS n_high,
           count(*) FILTER (x BETWEEN low AND high) AS n_ok,
           min(x) FILTER (x BETWEEN low AND high AND isfinite(x)) AS min_ok,
           max(x) FILTER (x BETWEEN low AND high AND isfinite(x)) AS max_ok
    FROM (FROM ({STORED_READINGS}) UNPIVOT INCLUDE NULLS (x FOR variable IN ({ALL_SENSORS}))) JOIN ranges USING (variable)
    GROUP BY modulo, variable"""

LATE_READINGS = """
    WITH before AS (
        SELECT id_lectura,
               max(max(hora)) OVER (ORDER BY id_lectura ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM readings GROUP BY id_lectura),
    measured AS (
        SELECT modulo, (epoch_us(latest) - epoch_us(hora)) // 1000000 AS behind
        FROM readings JOIN before USING (id_lectura))
    SELECT modulo, count(*) AS n_rows, count(*) FILTER (behind > 0) AS n_late,
           max(behind) FILTER (behind > 0) AS max_late_seconds,
           quantile_cont(behind, 0.5) FILTER (behind > 0) AS median_late_seconds
    FROM measured GROUP BY modulo"""

RESENT_READINGS = f"""
    SELECT modulo, hora, min(id_lectura) AS first_id, max(id_lectura) AS last_id, count(*) AS n_rows
    FROM ({STORED_READINGS}) WHERE {IS_VALID} GROUP BY modulo, hora, {ALL_SENSORS} HAVING count(DISTINCT id_lectura) > 1"""

STUCK_SENSOR_DAYS = f"""
    SELECT modulo, hora::DATE AS dia, variable, any_value(x) AS valor, count(*) AS n_values
    FROM (SELECT DISTINCT * FROM ({STORED_READINGS})) UNPIVOT (x FOR variable IN ({SENSORS}))
    WHERE CASE variable WHEN 'temperatura' THEN x BETWEEN 15 AND 45 WHEN 'humedad' THEN x BETWEEN 0 AND 100
                        ELSE x >= 0 AND isfinite(x) END
    GROUP BY ALL HAVING count(DISTINCT x) = 1 AND count(*) >= 5"""

MODULE_SILENCES = """
    SELECT * FROM (
        SELECT *, epoch(coalesce(silent_until, (SELECT max(hora) FROM readings)) - silent_from) / 3600 AS hours
        FROM (SELECT modulo, hora AS silent_from, lead(hora) OVER (PARTITION BY modulo ORDER BY hora) AS silent_until
              FROM (SELECT modulo, max(hora) OVER (ORDER BY id_lectura, hora) AS hora FROM readings)))
    WHERE hours >= 24"""
