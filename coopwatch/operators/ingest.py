"""Parse raw text exports into typed readings, and report rejected lines and unparseable values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopwatch.functions.parsing import (
    TIME_FORMAT,
    is_missing,
    parse_number,
    parse_time,
    parse_whole_number,
    split_cells,
)
from coopwatch.operators.columns import normalize_column_names, require_columns
from coopwatch.operators.joins import Lookup
from coopwatch.runtime import materialize_with_metrics
from coopwatch.schema import READING_KEYS, READINGS_SCHEMA

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _parse_column(name: str, time_format: str = TIME_FORMAT) -> Column:
    if name == "hora":
        return parse_time(name, time_format)
    return parse_whole_number(name) if name in READING_KEYS else parse_number(name)


def _normalize_and_validate(lines: DataFrame) -> DataFrame:
    return require_columns(normalize_column_names(lines), READINGS_SCHEMA)


def parse_readings(
    lines: DataFrame,
    passthrough_cols: Sequence[str] = (),
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Return ``passthrough_cols`` and the typed reading for each line with a parseable id, module and time.

    Unparseable sensor values become null, and ranges are not validated. Raises ``ValueError`` listing
    every missing required column.
    """
    parsed = F.struct(
        *(_parse_column(name, time_format).alias(name) for name in READINGS_SCHEMA)
    )
    # The generator blocks filter pushdown, which would otherwise parse the key columns twice.
    return (
        _normalize_and_validate(lines)
        .select(*passthrough_cols, F.inline(F.array(parsed)))
        .dropna(subset=READING_KEYS)
    )


def parse_latest_readings(
    lines: DataFrame, time_format: str = TIME_FORMAT
) -> DataFrame:
    """Parse readings and deduplicate by id, keeping the parseable line with the highest ``line_no``."""
    values = F.struct(*(name for name in READINGS_SCHEMA if name != "id_lectura"))
    readings = parse_readings(lines, ["line_no"], time_format)
    # An export may supply its own line numbers as strings.
    latest = F.max_by(values, F.struct(F.col("line_no").try_cast("bigint")))
    return (
        readings.groupBy("id_lectura")
        .agg(latest.alias("last"))
        .select("id_lectura", "last.*")
    )


def find_rejected_lines(lines: DataFrame, time_format: str = TIME_FORMAT) -> DataFrame:
    """Return the full lines that :func:`parse_readings` drops, with the first key column that failed to parse."""

    def parse_failure(name: str) -> Column:
        details = F.struct(
            F.lit(name).alias("failed_column"), F.col(name).alias("raw_cell")
        )
        return F.when(_parse_column(name, time_format).isNull(), details)

    failures = F.array_compact(F.array(*map(parse_failure, READING_KEYS)))
    rejected_df = (
        _normalize_and_validate(lines)
        .withColumn("_failures", failures)
        .filter("size(_failures) > 0")
    )
    return rejected_df.selectExpr(
        "* EXCEPT (_failures)",
        "_failures[0].failed_column AS failed_column",
        "_failures[0].raw_cell AS raw_cell",
        "size(_failures) AS n_failed",
    )


def profile_cells(lines: DataFrame) -> DataFrame:
    """Count the parsed, missing and unparseable values in each column."""
    counts_df = _normalize_and_validate(lines).agg(
        F.count("*").alias("n_lines"),
        *(
            F.count(_parse_column(name)).alias(f"parsed_{name}")
            for name in READINGS_SCHEMA
        ),
        *(
            F.count_if(is_missing(name)).alias(f"missing_{name}")
            for name in READINGS_SCHEMA
        ),
    )
    stack_args = ", ".join(
        f"'{name}', parsed_{name}, missing_{name}, n_lines - parsed_{name} - missing_{name}"
        for name in READINGS_SCHEMA
    )
    return counts_df.selectExpr(
        f"stack({len(READINGS_SCHEMA)}, {stack_args}) AS (column_name, n_parsed, n_missing, n_unreadable)"
    )


def validate_headers(uploads: DataFrame) -> DataFrame:
    """Validate each file's header in a DataFrame of ``file_name``, ``line_no`` and ``line_text``.

    A file is ``accepted`` if its header contains every reading column exactly once. ``places`` holds
    the zero-based position of each of those columns.
    """
    files_df = uploads.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("header"),
        F.expr("count(*) - 1 AS n_lines"),
    )
    header = F.regexp_replace("header", f"^{_BYTE_ORDER_MARK}", "")
    column_names = F.transform(split_cells(header), lambda name: F.lower(F.trim(name)))
    validated_df = files_df.withColumns(
        {"names": column_names, "required": F.lit(list(READINGS_SCHEMA))}
    ).selectExpr(
        "*",
        "array_except(required, names) AS missing",
        "filter(required, wanted -> size(filter(names, name -> name = wanted)) > 1) AS repeated",
    )
    return validated_df.selectExpr(
        "file_name",
        "array_join(missing, ',') AS missing_columns",
        "array_join(repeated, ',') AS repeated_columns",
        "size(filter(names, name -> NOT array_contains(required, name))) AS n_extra",
        "n_lines",
        "size(missing) + size(repeated) = 0 AS accepted",
        "transform(required, wanted -> int(array_position(names, wanted)) - 1) AS places",
    )


def parse_uploads(
    uploads: DataFrame, headers: DataFrame, time_format: str = TIME_FORMAT
) -> DataFrame:
    """Parse each accepted file using its own header, returning ``file_name`` and the typed readings.

    Lines are parsed in their input partitions, so one large file takes no longer than many small ones.
    Header lines are dropped like any other line without a parseable id.
    """
    column_positions = Lookup.of(
        headers.filter("accepted").select("file_name", "places"), ["file_name"]
    )
    split_df = column_positions.join(uploads).select(
        "file_name", "places", split_cells(F.col("line_text")).alias("cells")
    )
    column_exprs = [
        f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(READINGS_SCHEMA)
    ]
    return parse_readings(
        split_df.selectExpr("file_name", *column_exprs), ["file_name"], time_format
    )


def find_new_readings(readings: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct ``readings`` that are not in ``existing_df``, using null-safe equality.

    The scan of ``existing_df`` is limited to the incoming id range, and only rows with a matching id
    are compared. ``readings`` is read twice.
    """
    metrics = F.count("*"), F.min("id_lectura"), F.max("id_lectura")
    ids_df, (n_ids, min_id, max_id) = materialize_with_metrics(
        readings.select("id_lectura").distinct(), *metrics
    )
    in_range_df = existing_df.filter(F.col("id_lectura").between(min_id, max_id))
    existing_df = Lookup(ids_df, ["id_lectura"], n_ids).join(in_range_df, "left_semi")
    union_df = readings.withColumn("is_stored", F.lit(False)).unionByName(
        existing_df.withColumn("is_stored", F.lit(True))
    )
    return (
        union_df.groupBy(*READINGS_SCHEMA)
        .agg(F.bool_or("is_stored").alias("seen"))
        .filter("NOT seen")
        .drop("seen")
    )
