"""SQL equivalents of the queries in :mod:`coopwatch.queries.reports`."""

from coopwatch.queries.common_sql import (
    ARCHIVED_RESULTS,
    FEATURES,
    SENSORS,
    format_columns,
    unpivot_features_sql,
)

_FLAGGED = f"SELECT * FROM ({ARCHIVED_RESULTS}) WHERE anomalia = 1"
_SENSOR_VALUES = f"FROM ({ARCHIVED_RESULTS}) UNPIVOT INCLUDE NULLS (valor FOR variable IN ({SENSORS}))"
_STATISTICS = """count(x) AS n_values, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std,
                 min(x) AS min_value, max(x) AS max_value"""

ANOMALY_SUMMARY = f"""
    WITH totals AS (SELECT count(*) AS n, coalesce(sum(anomalia), 0) AS flags FROM ({ARCHIVED_RESULTS}))
    SELECT unnest(['total', 'normales', 'anomalias', 'porcentaje_anomalias']) AS metrica,
           unnest([n, n - flags, flags, if(n = 0, 0, round_even(1000000 * flags / n, 0) / 10000)]::DOUBLE[]) AS valor
    FROM totals"""

SENSOR_STATS_BY_CLASS = f"""
    SELECT anomalia, variable, {_STATISTICS}
    FROM (SELECT *, CASE WHEN isfinite(valor) THEN valor END AS x {_SENSOR_VALUES}) GROUP BY anomalia, variable"""

SCORE_STATS_BY_CLASS = f"""
    SELECT anomalia, {_STATISTICS}
    FROM (SELECT anomalia, CASE WHEN isfinite(anomaly_score) THEN anomaly_score END AS x FROM ({ARCHIVED_RESULTS}))
    GROUP BY anomalia"""

TOP_ANOMALIES = f"""
    SELECT (row_number() OVER (ORDER BY anomaly_score NULLS LAST, row_no))::INT AS anomaly_rank, * EXCLUDE (read_at)
    FROM ({_FLAGGED}) QUALIFY anomaly_rank <= 50"""

FIRST_ANOMALIES = f"""
    SELECT (row_number() OVER (ORDER BY read_at, row_no))::INT AS time_rank, read_at AS hora, modulo, {SENSORS},
           anomaly_score
    FROM ({_FLAGGED}) WHERE read_at IS NOT NULL QUALIFY time_rank <= 10"""

ANOMALIES_BY_MODULE = f"""
    SELECT modulo, count(*) AS cantidad, (row_number() OVER (ORDER BY count(*) DESC, modulo))::INT AS module_rank
    FROM ({_FLAGGED}) WHERE modulo IS NOT NULL GROUP BY modulo"""

TOP_MODULES = f"""
    SELECT module_rank, modulo::VARCHAR AS module_label, cantidad
    FROM ({ANOMALIES_BY_MODULE}) WHERE module_rank <= 15"""

ANOMALIES_BY_HOUR = f"""
    SELECT hour(read_at)::INT AS hora_dia, count(*) AS cantidad
    FROM ({_FLAGGED}) WHERE read_at IS NOT NULL GROUP BY ALL"""

_FINITE_ZSCORES = f"SELECT * FROM ({unpivot_features_sql('FROM zscore_archive', keep='row_no,')}) WHERE isfinite(x)"

FEATURE_DEVIATION = f"""
    SELECT feature, avg(abs(x)) AS promedio_abs_zscore,
           (row_number() OVER (ORDER BY avg(abs(x)) DESC NULLS LAST, feature))::INT AS feature_rank
    FROM (SELECT unnest([{format_columns("'{c}'", FEATURES)}]) AS feature)
    LEFT JOIN (FROM ({_FINITE_ZSCORES}) SEMI JOIN ({_FLAGGED}) USING (row_no)) USING (feature)
    WHERE (SELECT count(*) FROM scored_archive) = (SELECT count(*) FROM zscore_archive)
    GROUP BY feature"""

ANOMALY_TOP_FEATURE = f"""
    SELECT row_no, id_lectura, modulo, feature, x AS zscore
    FROM ({_FLAGGED}) LEFT JOIN ({_FINITE_ZSCORES}) USING (row_no)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY abs(x) DESC, feature_no) = 1"""

ANOMALY_EPISODES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY modulo ORDER BY read_at, row_no) AS place,
               place - row_number() OVER (PARTITION BY modulo, anomalia ORDER BY read_at, row_no) AS island
        FROM ({ARCHIVED_RESULTS}) WHERE modulo IS NOT NULL AND read_at IS NOT NULL)
    SELECT arg_min(row_no, place) AS first_row_no, modulo, min(read_at) AS started, max(read_at) AS ended,
           count(*) AS cantidad, min(anomaly_score) FILTER (isfinite(anomaly_score)) AS lowest_score
    FROM numbered WHERE anomalia = 1 GROUP BY modulo, island"""

CLASS_COUNTS = f"""
    SELECT anomalia, count(row_no) AS cantidad
    FROM (VALUES (0), (1)) classes (anomalia) LEFT JOIN ({ARCHIVED_RESULTS}) USING (anomalia) GROUP BY anomalia"""

SCORE_HISTOGRAM = """
    WITH scores AS (SELECT anomaly_score AS x FROM scored_archive WHERE isfinite(anomaly_score)),
    span AS (
        SELECT if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, (max(x) + pad - lo) / 60 AS width
        FROM scores HAVING count(*) > 0),
    bins AS (
        SELECT bin_no::INT AS bin_no, lo + (bin_no - 1) * width AS bin_low, lo + bin_no * width AS bin_high
        FROM (SELECT *, unnest(range(1, 61)) AS bin_no FROM span))
    SELECT bin_no, bin_low, bin_high, count(x) AS cantidad
    FROM bins LEFT JOIN scores ON x >= bin_low AND x < if(bin_no = 60, 'inf'::DOUBLE, bin_high) GROUP BY ALL"""

_BOX_PLOT_POINTS = f"""
    WITH points AS (
        SELECT row_no, variable, anomalia, valor {_SENSOR_VALUES} WHERE anomalia IN (0, 1) AND isfinite(valor)),
    boxes AS (
        SELECT variable, anomalia, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.5) AS median,
               quantile_cont(valor, 0.75) AS q3
        FROM points GROUP BY variable, anomalia QUALIFY count(*) OVER (PARTITION BY variable) = 2)
    SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - valor > 1e-9 THEN 'low'
                   WHEN valor - (q3 + 1.5 * (q3 - q1)) > 1e-9 THEN 'high' END AS side
    FROM points JOIN boxes USING (variable, anomalia)"""

BOX_STATS = f"""
    SELECT variable, anomalia, count(*) AS n_values, q1, median, q3,
           least(min(valor) FILTER (side IS NULL), q1) AS whisker_low,
           greatest(max(valor) FILTER (side IS NULL), q3) AS whisker_high, count(side) AS n_outliers
    FROM ({_BOX_PLOT_POINTS}) GROUP BY variable, anomalia, q1, median, q3"""

BOX_OUTLIERS = f"SELECT row_no, variable, anomalia, valor, side FROM ({_BOX_PLOT_POINTS}) WHERE side IS NOT NULL"

LABELLED_SERIES = f"""
    WITH kept AS (
        FROM ({ARCHIVED_RESULTS}) WHERE read_at IS NOT NULL
        QUALIFY (row_number() OVER (ORDER BY read_at, row_no) - 1) % greatest(count(*) OVER () // 30000, 1) = 0)
    SELECT row_no, variable, read_at AS hora, anomalia, valor
    FROM kept UNPIVOT INCLUDE NULLS (valor FOR variable IN ({SENSORS})) WHERE anomalia IN (0, 1)"""
