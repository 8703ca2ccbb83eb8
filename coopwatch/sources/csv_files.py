"""Read and write UTF-8 CSV files with a header and RFC 4180 quoting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coopwatch.functions.parsing import split_cells
from coopwatch.operators.joins import Lookup
from coopwatch.operators.ordering import slice_by_range, with_row_number
from coopwatch.runtime import materialize, materialize_and_count
from coopwatch.schema import (
    READINGS_SCHEMA,
    PREDICTION_SCHEMA,
    TableSchema,
    to_ddl,
    quoted,
)
from coopwatch.sources import files
from coopwatch.sources.csv_records import (
    FILE_ORDER,
    IS_NON_BLANK,
    merge_multiline_records,
    has_unclosed_quote,
)

_KNOWN_COLUMNS = {*READINGS_SCHEMA, *PREDICTION_SCHEMA}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# On numeric data, higher compression levels take several times as long for little size reduction.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def read_raw_csv(
    spark: SparkSession, path: str, position: str | None = None
) -> DataFrame:
    """Read a file, or a directory of files sharing a header, as string columns with trimmed, lowercase names.

    Large files are split across tasks, even with multiline cells. If ``position`` names a column
    not in the files, it is added as a zero-based record index, with files ordered by name.
    """
    source = CsvSource.open(spark, path)
    return source.cells(None if position in source.columns else position)


@dataclass(frozen=True)
class CsvSource:
    """CSV files with a validated header. ``mended`` holds the reassembled records if any span multiple lines."""

    spark: SparkSession
    path: str
    columns: Sequence[str]
    mended: DataFrame | None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CsvSource":
        """Open the files. Raises ``FileNotFoundError`` if there are none, or ``ValueError`` if their headers differ."""
        text_df = spark.read.text(_require_path(spark, path))
        metadata_exprs = (
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
        )
        lines = text_df.selectExpr(
            *metadata_exprs, "monotonically_increasing_id() AS line_no", "value"
        )
        headers, merged_records = (
            _collect_headers(lines.filter("""block = 0 OR contains(value, '"')""")),
            None,
        )
        if any(header.has_breaks for header in headers):
            records = merge_multiline_records(lines)
            merged_records = records.filter("NOT is_header").drop("is_header")
            if any(header.is_broken for header in headers):
                headers = _collect_headers(records.filter("is_header"))
        return cls(
            spark,
            path,
            _disambiguate_column_names(_resolve_common_header(headers)),
            merged_records,
        )

    def cells(self, position: str | None = None) -> DataFrame:
        """Return the cells as strings. If given, the ``position`` column is added or replaced as a zero-based index."""
        positional_schema = ", ".join(f"_c{i} string" for i in range(len(self.columns)))
        column_exprs = [
            f"_c{i} AS {quoted(name)}"
            for i, name in enumerate(self.columns)
            if name != position
        ]
        if self.mended is None:
            df = self.spark.read.options(**_CSV_OPTIONS).csv(
                self.path, positional_schema
            )
            df = df if position is None else _with_file_position(df, "_place")
        else:
            records = (
                self.mended
                if position is None
                else with_row_number(self.mended, FILE_ORDER, "_place")
            )
            options = {
                name: str(value)
                for name, value in _CSV_OPTIONS.items()
                if name != "header"
            }
            df = records.select(
                "*", F.inline(F.array(F.from_csv("value", positional_schema, options)))
            )
        return df.selectExpr(
            *([f"_place AS {quoted(position)}"] if position else []), *column_exprs
        )


def _require_path(spark: SparkSession, path: str) -> str:
    if not files.has_data(spark, path):
        raise FileNotFoundError(f"No CSV input at {path}")
    return path


def _collect_headers(lines: DataFrame) -> list[Row]:
    """Collect the distinct headers (each file's first non-blank line) with their ``cells`` and an example ``file``.

    ``is_broken`` flags an unclosed quote in the header, and ``has_breaks`` flags one in any line.
    """
    per_file = lines.filter(IS_NON_BLANK).groupBy("file")
    file_headers = per_file.agg(
        F.min_by("value", F.struct("block", "line_no")).alias("header"),
        F.bool_or(has_unclosed_quote(F.col("value"))).alias("has_breaks"),
    )
    distinct_headers = file_headers.groupBy("header").agg(
        F.min("file").alias("file"), F.bool_or("has_breaks").alias("has_breaks")
    )
    header = F.col("header")
    return distinct_headers.withColumns(
        {"cells": split_cells(header), "is_broken": has_unclosed_quote(header)}
    ).collect()


def _resolve_common_header(headers: Sequence[Row]) -> Sequence[str]:
    variants = {
        tuple(cell.strip().lower() for cell in header.cells): header.file
        for header in headers
    }
    if len(variants) > 1:
        first_file, second_file, *_ = sorted(variants.values())
        raise ValueError(f"The headers of {first_file} and {second_file} differ")
    return next(iter(variants), [""])


def _disambiguate_column_names(header: Sequence[str]) -> list[str]:
    """Give unnamed and duplicate extra columns unique names. Duplicate known columns are left to be rejected later."""
    return [
        (
            name
            if name and (name in _KNOWN_COLUMNS or name not in header[:i])
            else f"{name}_c{i}"
        )
        for i, name in enumerate(header)
    ]


def _with_file_position(records: DataFrame, output_col: str) -> DataFrame:
    """Index records straight from a file scan, using row counts per file block to avoid shuffling the records."""
    block_keys = ["_file", "_block"]
    metadata_exprs = [
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
    ]
    records_with_ids = materialize(
        records.selectExpr("*", *metadata_exprs, "monotonically_increasing_id() AS _no")
    )
    block_sizes = records_with_ids.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.min("_no").alias("low")
    )
    block_sizes, n_blocks = materialize_and_count(block_sizes)
    blocks = slice_by_range(block_sizes, block_keys, n_rows=n_blocks)
    offset = blocks.running_total(F.col("n")) - F.col("n") - F.col("low")
    offsets = Lookup.of(
        blocks.rows.select(*block_keys, offset.alias("_shift")), block_keys
    )
    return offsets.join(records_with_ids).selectExpr(
        f"_no + _shift AS {output_col}", "* EXCEPT (_file, _block, _no, _shift)"
    )


def read_typed(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Read :func:`write_csv` output with the given schema, failing on malformed records."""
    string_overrides = {
        name: "string" for name, dtype in schema.items() if dtype == "timestamp_ntz"
    }
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="string" in schema.values(), enforceSchema=False
    )
    df = reader.csv(
        _require_path(spark, path),
        to_ddl({**schema, **string_overrides}),
        mode="FAILFAST",
    )
    return df.withColumns(
        {name: F.col(name).cast("timestamp_ntz") for name in string_overrides}
    )


def write_csv(df: DataFrame, path: str, *, compress: bool = False) -> None:
    """Write a directory of CSV files, overwriting existing output. Timestamps keep their fractional seconds.

    With ``compress``, each part file is gzipped; this module's readers detect that from the file extension.
    """
    timestamp_casts = {
        name: F.expr(f"string({quoted(name)})")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamp_casts).write.options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if compress else {})
    )
    writer.csv(files.validate_overwrite_path(df.sparkSession, path), mode="overwrite")


def select_file_lines(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Select ``file_name`` (relative to ``base_dir``), ``block`` and ``line_text`` from a text source or stream."""
    prefix_pattern = f"^[^/]*+(//[^/]*+)?+(/[^/]++){{{files.get_path_depth(text_df.sparkSession, base_dir)}}}/"
    # Spark reports URL-encoded paths, but leaves plus signs unescaped.
    file_name_expr = f"url_decode(replace(regexp_replace(_metadata.file_path, '{prefix_pattern}', ''), '+', '%2B'))"
    return text_df.selectExpr(
        f"{file_name_expr} AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` that sorts lines in file order. Apply directly to the output of :func:`select_file_lines`."""
    return lines.selectExpr(
        "file_name",
        "struct(block, monotonically_increasing_id() AS no) AS line_no",
        "line_text",
    )


def read_uploads(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Read the raw lines from a directory of CSV files whose headers may differ."""
    if not files.exists(spark, upload_dir):
        raise FileNotFoundError(f"No upload folder at {upload_dir}")
    return with_line_numbers(
        select_file_lines(
            spark.read.text(upload_dir, recursiveFileLookup=True), upload_dir
        )
    )
