"""Shared fragments for the reference SQL. They share no code with the operators they validate."""

SENSORS = "temperatura, humedad, co, co2, nh3"
ALL_SENSORS = "temperatura, humedad, o2, co, co2, nh3"
KEYS = "id_lectura, modulo, hora"
FEATURES = f"{SENSORS}, temp_ma5, co2_ma5, delta_temp, delta_co2, hora_dia, heat_index"
TIME_ORDER = f"hora, id_lectura, modulo, {SENSORS}"
IS_VALID = "temperatura BETWEEN 15 AND 45 AND humedad BETWEEN 0 AND 100 AND co >= 0 AND co2 >= 0 AND nh3 >= 0"


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Format ``template`` for each comma-separated column; ``{c}`` is its name and ``{i}`` its index."""
    return separator.join(
        template.format(c=name, i=index)
        for index, name in enumerate(columns.split(", "))
    )


def parse_integer_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?[0-9]+(\.0*)?')
                THEN try_cast(split_part(trim({column}, ' '), '.', 1) AS BIGINT) END"""


def number(column: str) -> str:
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return f"CASE WHEN regexp_full_match(trim({column}, ' '), '{pattern}') THEN try_cast(trim({column}) AS DOUBLE) END"


def parse_timestamp_sql(column: str) -> str:
    parsed = f"try_strptime(trim({column}, ' '), '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = trim({column}, ' ') THEN {parsed} END"


def parse_readings_sql(source_table: str, keep: str = "") -> str:
    """Build SQL that parses string columns into typed readings, dropping rows with missing or invalid keys."""
    sensor_exprs = ", ".join(
        f"{number(name)} AS {name}" for name in ALL_SENSORS.split(", ")
    )
    return f"""
        SELECT * FROM (
            SELECT {keep} {parse_integer_sql("id_lectura")} AS id_lectura, {parse_integer_sql("modulo")} AS modulo,
                   {parse_timestamp_sql("hora")} AS hora, {sensor_exprs}
            FROM {source_table})
        WHERE id_lectura IS NOT NULL AND modulo IS NOT NULL AND hora IS NOT NULL"""


def derive_features_sql(
    valid_sql: str, partition_by: str = "", default_delta: str = "NULL"
) -> str:
    """Build SQL that adds the six derived features to valid rows, with one series per ``partition_by`` value."""
    return f"""
        SELECT *,
               avg(temperatura) OVER recent AS temp_ma5,
               avg(CASE WHEN isfinite(co2) THEN co2 END) OVER recent AS co2_ma5,
               coalesce(temperatura - lag(temperatura) OVER series, {default_delta}) AS delta_temp,
               coalesce(co2 - lag(co2) OVER series, {default_delta}) AS delta_co2,
               hour(hora)::INT AS hora_dia,
               temperatura * humedad AS heat_index
        FROM ({valid_sql})
        WINDOW series AS ({f"PARTITION BY {partition_by}" if partition_by else ""} ORDER BY {TIME_ORDER}, tie),
               recent AS (series ROWS 4 PRECEDING)"""


def filter_complete_sql(source_sql: str, keep: str = "") -> str:
    return f"SELECT {keep} {KEYS}, {FEATURES} FROM ({source_sql}) WHERE {format_columns('isfinite({c}::DOUBLE)', FEATURES, ' AND ')}"


def live_features_sql(partition_by: str = "0") -> str:
    """Build SQL that computes features over an explicit block per id: its rows and those of the previous 50 ids."""
    blocks_sql = f"""
        SELECT *, unnest(range(id_rank, id_rank + 51)) AS block
        FROM (SELECT *, dense_rank() OVER (PARTITION BY {partition_by} ORDER BY id_lectura) AS id_rank,
                     row_number() OVER () AS tie
              FROM ({STORED_READINGS}))
        WHERE {IS_VALID}"""
    return filter_complete_sql(
        f"SELECT * FROM ({derive_features_sql(blocks_sql, f'{partition_by}, block', '0')}) WHERE block = id_rank"
    )


def unpivot_features_sql(source_sql: str, keep: str = "") -> str:
    """Build SQL that unpivots the features into ``feature_no``, ``feature`` and the value ``x``."""
    return f"""
        SELECT {keep} unnest(range(11))::INT AS feature_no, unnest([{format_columns("'{c}'", FEATURES)}]) AS feature,
               unnest([{format_columns("{c}::DOUBLE", FEATURES)}]) AS x
        FROM ({source_sql})"""


def zscore_list_sql(model_id: str) -> str:
    """Build a SQL list of a row's eleven z-scores using a saved scaler."""
    param_template = f"(SELECT {{}} FROM model_scalers WHERE model_id = {model_id} AND feature_no = {{{{i}}}})"
    return (
        "["
        + format_columns(
            f"({{c}} - {param_template.format('mean')}) / {param_template.format('std')}",
            FEATURES,
        )
        + "]"
    )


def score_with_forest_sql(source_sql: str, zscores_expr: str, model_id: str) -> str:
    """Build SQL that adds ``mean_path``, ``raw_score``, ``anomaly_score`` and ``anomalia`` using a saved forest."""
    avg_path_length = "CASE WHEN {m} <= 2 THEN {m} - 1 ELSE 2 * (ln({m} - 1) + 0.5772156649) - 2 * ({m} - 1) / {m} END"
    return f"""
        WITH RECURSIVE
        points AS MATERIALIZED (SELECT *, {zscores_expr} AS z, row_number() OVER () AS point FROM ({source_sql})),
        nodes AS (SELECT * FROM model_nodes WHERE model_id = {model_id}),
        version AS (SELECT * FROM model_versions WHERE model_id = {model_id}),
        visits AS (
            SELECT point, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no, 1 AS node_no, 0 AS steps
            FROM points
            UNION ALL
            SELECT point, tree_no, 2 * node_no + (z[feature_no + 1] > threshold)::INT, steps + 1
            FROM visits JOIN nodes USING (tree_no, node_no) JOIN points USING (point)
            WHERE feature_no >= 0),
        paths AS (
            SELECT point, list_avg(list_sort(list(steps + {avg_path_length.format(m="n_rows")}))) AS mean_path
            FROM visits JOIN nodes USING (tree_no, node_no) WHERE feature_no < 0 GROUP BY point),
        raw AS (
            SELECT *, -pow(2, -mean_path / (SELECT {avg_path_length.format(m="max_samples")} FROM version)) AS raw_score,
                   (SELECT score_offset FROM version) AS cut
            FROM points JOIN paths USING (point))
        SELECT * EXCLUDE (z, point, cut), raw_score - cut AS anomaly_score, (raw_score < cut)::INT AS anomalia
        FROM raw"""


DEPLOYED_MODEL_ID = "(SELECT max(model_id) FROM model_versions)"
PREVIOUS_MODEL_ID = "(SELECT min(model_id) FROM (SELECT model_id FROM model_versions ORDER BY model_id DESC LIMIT 2))"


def score_features_sql(features_sql: str, model_id: str = DEPLOYED_MODEL_ID) -> str:
    return score_with_forest_sql(features_sql, zscore_list_sql(model_id), model_id)


STORED_READINGS = f"SELECT {KEYS}, {format_columns('CASE WHEN NOT isnan({c}) THEN {c} END AS {c}', ALL_SENSORS)} FROM readings"


def distinct_valid_sql(source_sql: str = STORED_READINGS) -> str:
    return f"SELECT DISTINCT *, o2 AS tie FROM ({source_sql}) WHERE {IS_VALID}"


EXPORTED_READINGS = parse_readings_sql("readings_csv")
BATCH_FEATURES = filter_complete_sql(derive_features_sql(distinct_valid_sql()))

ARCHIVED_RESULTS = f"""
    SELECT row_no, id_lectura, modulo, hora, {format_columns("CASE WHEN NOT isnan({c}) THEN {c} END AS {c}", SENSORS)},
           coalesce(try_cast(trunc({number("anomalia")}) AS INT), 0) AS anomalia,
           CASE WHEN NOT isnan(anomaly_score) THEN anomaly_score END AS anomaly_score,
           {parse_timestamp_sql("hora")} AS read_at
    FROM scored_archive"""

LOG_READING_COLUMNS = (
    f"hora, modulo::VARCHAR AS modulo, {format_columns('{c}::FLOAT AS {c}', SENSORS)}"
)
