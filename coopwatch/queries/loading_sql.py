"""Reference SQL for :mod:`coopwatch.queries.loading`."""

from coopwatch.queries.common_sql import (
    KEYS,
    ALL_SENSORS,
    STORED_READINGS,
    parse_timestamp_sql,
    format_columns,
    number,
    parse_readings_sql,
    parse_integer_sql,
)

_COLUMNS = f"{KEYS}, {ALL_SENSORS}"
_REQUIRED_COLUMNS = "[" + format_columns("'{c}'", _COLUMNS) + "]"
_PARSE_EXPRS = {
    "id_lectura": parse_integer_sql("id_lectura"),
    "modulo": parse_integer_sql("modulo"),
    "hora": parse_timestamp_sql("hora"),
    **{name: number(name) for name in ALL_SENSORS.split(", ")},
}
_NULL_TOKENS = """('', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', '<NA>', 'None',
              '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

_LINES = """
    SELECT file_name, line_no,
           [replace(regexp_replace(cell, '^ *"(.*)" *$', '\\1'), '""', '"')
            FOR cell IN regexp_extract_all(ltrim(line_text, chr(65279)) || ',', '((?:[^",]|"[^"]*")*),', 1)] AS cells
    FROM csv_uploads"""

_HEADERS = f"""
    SELECT *, [name FOR name IN {_REQUIRED_COLUMNS} IF NOT list_contains(names, name)] AS missing,
              [name FOR name IN {_REQUIRED_COLUMNS} IF len([1 FOR other IN names IF other = name]) > 1] AS repeated,
              len(missing) + len(repeated) = 0 AS accepted
    FROM (SELECT file_name, [lower(trim(cell, ' ')) FOR cell IN arg_min(cells, line_no)] AS names,
                 count(*) - 1 AS n_lines
          FROM ({_LINES}) GROUP BY file_name)"""

CSV_HEADER_CHECK = f"""
    SELECT file_name, coalesce(array_to_string(missing, ','), '') AS missing_columns,
           coalesce(array_to_string(repeated, ','), '') AS repeated_columns,
           len([1 FOR name IN names IF NOT list_contains({_REQUIRED_COLUMNS}, name)])::INT AS n_extra, n_lines, accepted
    FROM ({_HEADERS})"""

UPLOADED_READINGS = parse_readings_sql(
    f"""(SELECT file_name, {format_columns("cells[list_position(names, '{c}')] AS {c}", _COLUMNS)}
         FROM ({_LINES}) JOIN ({_HEADERS}) USING (file_name) WHERE accepted)""",
    keep="file_name,",
)

INGEST_REJECTS = f"""
    SELECT line_no,
           CASE WHEN no_id THEN 'id_lectura' WHEN no_module THEN 'modulo' ELSE 'hora' END AS failed_column,
           CASE WHEN no_id THEN id_lectura WHEN no_module THEN modulo ELSE hora END AS raw_cell,
           no_id::INT + no_module::INT + no_time::INT AS n_failed
    FROM (SELECT *, {_PARSE_EXPRS["id_lectura"]} IS NULL AS no_id, {_PARSE_EXPRS["modulo"]} IS NULL AS no_module,
                 {_PARSE_EXPRS["hora"]} IS NULL AS no_time
          FROM readings_csv)
    WHERE no_id OR no_module OR no_time"""

INGEST_CELL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({parsed}) AS n_parsed,
               count(*) FILTER (coalesce(trim({name}, ' '), '') IN {_NULL_TOKENS}) AS n_missing,
               count(*) FILTER ({parsed} IS NULL AND trim({name}, ' ') NOT IN {_NULL_TOKENS}) AS n_unreadable
        FROM readings_csv""" for name, parsed in _PARSE_EXPRS.items()
)

UPSERT_READINGS = f"""
    WITH winners AS (
        SELECT {_COLUMNS} FROM ({parse_readings_sql("readings_csv", keep="line_no,")})
        QUALIFY line_no = max(line_no) OVER (PARTITION BY id_lectura))
    SELECT *, if(id_lectura IN (SELECT id_lectura FROM readings), 'replaced', 'inserted') AS merge_action FROM winners
    UNION ALL
    SELECT *, 'kept' FROM ({STORED_READINGS}) ANTI JOIN winners USING (id_lectura)"""
