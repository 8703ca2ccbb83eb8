"""Data quality checks for stored readings and health checks for the modules that send them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopwatch.functions.values import all_finite, day_of, seconds_between
from coopwatch.operators.cleaning import filter_valid_readings
from coopwatch.operators.columns import cast_to_schema, unpivot_columns
from coopwatch.operators.ordering import drop_lookback_rows, slice_by_range
from coopwatch.operators.quantiles import describe
from coopwatch.runtime import materialize
from coopwatch.schema import (
    ALL_SENSORS,
    READING_KEYS,
    READINGS_SCHEMA,
    SENSORS,
    VALID_RANGES,
)

_EPOCH_SECONDS_TYPE = "decimal(20, 6)"


def _epoch_seconds() -> Column:
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("hora"))


def find_duplicate_ids(readings: DataFrame) -> DataFrame:
    """Return the ids stored more than once. ``n_versions`` is 1 when the rows are exact duplicates."""
    versions_df = (
        cast_to_schema(readings, READINGS_SCHEMA)
        .groupBy(*READINGS_SCHEMA)
        .agg(F.count("*").alias("copies"))
    )
    return (
        versions_df.groupBy("id_lectura")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.count_distinct("modulo").alias("n_modules"),
            F.min("hora").alias("first_hora"),
            F.max("hora").alias("last_hora"),
        )
        .filter("n_rows > 1")
    )


def find_resent_readings(readings: DataFrame) -> DataFrame:
    """Return the valid measurements stored under more than one id, which cleaning does not deduplicate."""
    measurement_cols = [name for name in READINGS_SCHEMA if name != "id_lectura"]
    return (
        filter_valid_readings(readings)
        .groupBy(*measurement_cols)
        .agg(
            F.min("id_lectura").alias("first_id"),
            F.max("id_lectura").alias("last_id"),
            F.count("*").alias("n_rows"),
        )
        .filter("first_id < last_id")
        .select("modulo", "hora", "first_id", "last_id", "n_rows")
    )


def summarize_sensor_faults(readings: DataFrame) -> DataFrame:
    """Count missing, too low, too high and valid values per module and sensor, with the valid min and max.

    A dead sensor has only missing values; a stuck sensor has equal ``min_ok`` and ``max_ok``.
    """

    def sensor_stats_sql(sensor: str) -> str:
        low, high = VALID_RANGES.get(sensor, (None, None))
        value = f"nanvl({sensor}, NULL)"
        too_low = "false" if low is None else f"{value} < {low}"
        too_high = "false" if high is None else f"{value} > {high}"
        in_range = f"{value} IS NOT NULL AND NOT ({too_low} OR {too_high})"
        finite_value = (
            f"if({in_range} AND abs({sensor}) < double('inf'), {sensor}, NULL)"
        )
        return f"""named_struct(
            'variable', '{sensor}', 'n_missing', count_if({value} IS NULL),
            'n_low', count_if({too_low}), 'n_high', count_if({too_high}), 'n_ok', count_if({in_range}),
            'min_ok', min({finite_value}), 'max_ok', max({finite_value}))"""

    sensor_stats = F.expr(
        f"array({', '.join(map(sensor_stats_sql, ALL_SENSORS))}) AS sensors"
    )
    return (
        readings.groupBy("modulo")
        .agg(sensor_stats)
        .select("modulo", F.inline("sensors"))
    )


def find_stuck_sensor_days(readings: DataFrame, min_values: int = 5) -> DataFrame:
    """Return the days on which a module's sensor reported at least ``min_values`` valid values, all identical.

    A stuck sensor passes cleaning, and a model soon learns its value as normal. Duplicate rows count
    once, and error codes outside the sensor's range are ignored.
    """
    in_range_cols = {
        name: F.when(
            F.col(name).between(low, float("inf") if high is None else high),
            F.col(name),
        )
        for name, (low, high) in VALID_RANGES.items()
    }
    cleaned_df = (
        cast_to_schema(readings, READINGS_SCHEMA).distinct().withColumns(in_range_cols)
    )
    values_df = unpivot_columns(
        cleaned_df, ["modulo", "hora"], SENSORS, "variable", "x"
    ).filter(all_finite("x"))
    return (
        values_df.groupBy("modulo", day_of("hora"), "variable")
        .agg(
            F.min("x").alias("valor"),
            F.max("x").alias("highest"),
            F.count("*").alias("n_values"),
        )
        .filter(
            (F.col("valor") == F.col("highest")) & (F.col("n_values") >= min_values)
        )
        .drop("highest")
    )


def find_reporting_gaps(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Return the gaps of at least ``min_hours`` in which a module sent no readings, valid or invalid.

    Module clocks can reset and readings can arrive late, so gaps use arrival time, estimated as the
    running maximum of ``hora`` over all readings in id order. An ongoing gap is measured up to the last
    arrival and has a null ``silent_until``. No gap fits within a clock hour, so readings are
    pre-aggregated and the window processes one row per module and hour regardless of volume.
    """
    keys_df = readings.select(*READING_KEYS).dropna()
    arrivals = slice_by_range(keys_df, ["id_lectura", "hora"])
    delay = (
        arrivals.running_max(_epoch_seconds(), _EPOCH_SECONDS_TYPE) - _epoch_seconds()
    )
    arrival_times_df = drop_lookback_rows(
        arrivals.rows.withColumn("hora", F.col("hora") + delay.cast("interval second"))
    )
    hourly_df = arrival_times_df.groupBy("modulo", day_of("hora"), F.hour("hora")).agg(
        F.min("hora").alias("first_heard"), F.max("hora").alias("silent_from")
    )
    next_arrival = F.lead("first_heard").over(
        Window.partitionBy("modulo").orderBy("first_heard")
    )
    gap_end = F.coalesce("silent_until", keys_df.agg(F.max("hora")).scalar())
    return (
        hourly_df.select("modulo", "silent_from", next_arrival.alias("silent_until"))
        .withColumn(
            "hours",
            seconds_between(F.col("silent_from"), gap_end).cast("double") / 3600,
        )
        .filter(F.col("hours") >= min_hours)
    )


def lateness_by_module(readings: DataFrame) -> DataFrame:
    """Return the count and delay of late readings (those older than an earlier arrival) per module.

    Arrival order is id order. Rows sharing an id are sorted by time, so they are never late relative
    to each other and a single running maximum covers all rows.
    """
    arrivals = slice_by_range(
        readings.select("id_lectura", "hora", "modulo"), ["id_lectura", "hora"]
    )
    delay = F.floor(
        arrivals.running_max(_epoch_seconds(), _EPOCH_SECONDS_TYPE) - _epoch_seconds()
    ).cast("bigint")
    delays_df = drop_lookback_rows(arrivals.rows.withColumn("behind", delay))
    lateness_df = materialize(
        delays_df.selectExpr("modulo", "nullif(behind, 0) AS seconds")
    )
    return describe(
        lateness_df, ["modulo"], "seconds", {"median_late_seconds": 0.5}
    ).selectExpr(
        "modulo",
        "n_rows",
        "n_values AS n_late",
        "bigint(max_value) AS max_late_seconds",
        "median_late_seconds",
    )
