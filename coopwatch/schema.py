"""Column names, table schemas and domain constants.

Columns keep the Spanish names used on the farms: *lectura* is a reading, *modulo* a sensor module,
*hora* the time, *hora_dia* the hour of the day, *dia* the date and *cantidad* a count.
"""

from collections.abc import Mapping

TableSchema = Mapping[str, str]
"""Mapping of column names to SQL types, in column order."""

READING_KEYS = ("id_lectura", "modulo", "hora")
ALL_SENSORS = ("temperatura", "humedad", "o2", "co", "co2", "nh3")

# The oxygen sensor rarely reports, so it is stored but not analysed.
SENSORS = ("temperatura", "humedad", "co", "co2", "nh3")

# Model inputs; a feature's number is its position in this tuple.
FEATURES = (
    *SENSORS,
    "temp_ma5",
    "co2_ma5",
    "delta_temp",
    "delta_co2",
    "hora_dia",
    "heat_index",
)

# Inclusive ranges of plausible sensor values; None means unbounded.
VALID_RANGES = {
    "temperatura": (15, 45),
    "humedad": (0, 100),
    "co": (0, None),
    "co2": (0, None),
    "nh3": (0, None),
}

# Chronological sort key. Neither timestamps nor ids are unique, so sensor values are the final tiebreakers.
SERIES_ORDER = ("hora", "id_lectura", "modulo", *SENSORS)

# Hash of the full reading, which distinguishes rows with the same id, module and timestamp.
READING_HASH = "reading_hash"

# Join key that links a row of features, z-scores or results to its source reading.
ROW_KEY = ("hora", "id_lectura", "modulo", READING_HASH)

_KEY_FIELDS = {"id_lectura": "bigint", "modulo": "bigint", "hora": "timestamp_ntz"}
_SENSOR_FIELDS = dict.fromkeys(SENSORS, "double")
_LOG_READING_FIELDS = {
    "hora": "timestamp_ntz",
    "modulo": "string",
    **dict.fromkeys(SENSORS, "float"),
}
_ZSCORE_FIELDS = dict.fromkeys(FEATURES, "double")

READINGS_SCHEMA = {**_KEY_FIELDS, **dict.fromkeys(ALL_SENSORS, "double")}
FEATURES_SCHEMA = {
    **_KEY_FIELDS,
    **dict.fromkeys(FEATURES, "double"),
    "hora_dia": "int",
}
ZSCORES_SCHEMA = {**_KEY_FIELDS, **_ZSCORE_FIELDS}
PREDICTION_SCHEMA = {"anomalia": "int", "anomaly_score": "double"}
SCORED_READINGS_SCHEMA = {**_KEY_FIELDS, **_SENSOR_FIELDS, **PREDICTION_SCHEMA}

ANOMALIES_SCHEMA = {
    **_LOG_READING_FIELDS,
    "anomalia": "tinyint",
    "anomaly_score": "float",
}
ANOMALY_LOG_SCHEMA = {"id": "bigint", **ANOMALIES_SCHEMA}
ALERTS_SCHEMA = {
    "id_lectura": "bigint",
    **_LOG_READING_FIELDS,
    "anomaly_score": "float",
}
ALERT_LOG_SCHEMA = {"id": "bigint", **ALERTS_SCHEMA, "detectado_en": "timestamp_ntz"}

SCALER_SCHEMA = {
    "feature_no": "int",
    "feature": "string",
    "n_rows": "bigint",
    "mean": "double",
    "std": "double",
}
NODES_SCHEMA = {
    "tree_no": "int",
    "node_no": "int",
    "feature_no": "int",
    "threshold": "double",
    "n_rows": "int",
}
MODEL_VERSIONS_SCHEMA = {
    "model_id": "bigint",
    "trained_at": "timestamp_ntz",
    "max_samples": "int",
    "contamination": "double",
    "score_offset": "double",
    "seed": "bigint",
    "per_module": "boolean",
}

TABLE_SCHEMAS: Mapping[str, TableSchema] = {
    "readings": READINGS_SCHEMA,
    "readings_csv": {
        "line_no": "bigint",
        **dict.fromkeys(READINGS_SCHEMA, "string"),
        "observaciones": "string",
    },
    "csv_uploads": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "scored_archive": {
        "row_no": "bigint",
        **SCORED_READINGS_SCHEMA,
        "hora": "string",
        "anomalia": "string",
    },
    "zscore_archive": {"row_no": "bigint", **_ZSCORE_FIELDS},
    "anomaly_log": ANOMALY_LOG_SCHEMA,
    "alert_log": ALERT_LOG_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "model_scalers": {"model_id": "bigint", **SCALER_SCHEMA},
    "model_nodes": {"model_id": "bigint", **NODES_SCHEMA},
}


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
