"""Synthetic sensor readings with realistic data quality issues."""

import math
import random
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coopwatch.schema import READINGS_SCHEMA, TableSchema, to_ddl

# Just before the DST transition in the test session's time zone, where 02:00 to 03:00 does not exist.
START = datetime(2025, 3, 9, 1, 0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Reading(NamedTuple):
    id_lectura: int
    modulo: int = 1
    hora: datetime | None = START
    temperatura: float | None = 25.0
    humedad: float | None = 50.0
    o2: float | None = None
    co: float | None = 1800.0
    co2: float | None = 2000.0
    nh3: float | None = 2200.0


def make_arrow_table(rows: list, schema: TableSchema = READINGS_SCHEMA) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.table(
        [
            pa.array(values, _ARROW_TYPES[dtype])
            for dtype, values in zip(schema.values(), columns)
        ],
        [*schema],
    )


def table(
    spark: SparkSession, rows: list, schema: TableSchema = READINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_valid_readings(
    count: int, seed: int = 0, step: timedelta = timedelta(seconds=30)
) -> list[Reading]:
    """Generate valid readings for three modules in timestamp order, with IDs starting at 1."""
    rng = random.Random(seed)

    def sample_clipped_normal(mean: float, stddev: float) -> float:
        return round(mean + stddev * max(min(rng.gauss(0, 1), 3.0), -3.0), 1)

    return [
        Reading(
            reading_id,
            rng.randint(1, 3),
            START + reading_id * step,
            temperatura=sample_clipped_normal(28, 2),
            humedad=sample_clipped_normal(45, 8),
            co=sample_clipped_normal(1800, 250),
            co2=sample_clipped_normal(2200, 500),
            nh3=sample_clipped_normal(2200, 250),
        )
        for reading_id in range(1, count + 1)
    ]


def make_dirty_readings(
    count: int, seed: int = 0, step: timedelta = timedelta(seconds=30)
) -> list[Reading]:
    """Generate readings in ID order with late arrivals, timestamp ties, duplicate rows, ID collisions and invalid values."""
    rng = random.Random(seed)
    faults = [
        {"temperatura": -127.0},
        {"temperatura": 45.0},
        {"humedad": None},
        {"humedad": 0.0},
        {"co": math.nan},
        {"co2": math.inf},
        {"co2": 60_000.0},
        {"nh3": math.inf},
        {"nh3": -1.0},
        {"o2": math.nan},
        {"hora": datetime(2000, 1, 1)},
    ]
    rows = []
    for reading in make_valid_readings(count, seed, step=step):
        reading = reading._replace(id_lectura=(reading.id_lectura - 4) * 1_500_000_000)
        if rng.random() < 0.2:
            reading = reading._replace(
                hora=reading.hora - rng.choice([1, 1, 2, 30, 70]) * step
            )
        if rng.random() < 0.2:
            reading = reading._replace(**rng.choice(faults))
        rows.append(reading)
        if rng.random() < 0.12:
            overrides = [{}, {}, {"o2": 20.5}, {"o2": None}, {"modulo": 9, "co2": 7.0}]
            rows.append(reading._replace(**rng.choice(overrides)))
    return rows


def with_skew(rows: list[Reading], kind: str) -> list[Reading]:
    """Add 50% more rows with one hot key in column ``kind``, or exact duplicates if ``kind`` is ``"copies"``."""
    template = next(row for row in rows[len(rows) // 2 :] if row.hora > START)
    extra_rows = make_valid_readings(
        len(rows) // 2, seed=99, step=timedelta(seconds=55)
    )
    if kind == "copies":
        return rows + [
            Reading(template.id_lectura, template.modulo, template.hora)
        ] * len(extra_rows)
    return rows + [
        row._replace(**{kind: getattr(template, kind)}) for row in extra_rows
    ]


SKEW_KINDS = ("copies", "id_lectura", "modulo", "hora")
