"""Parse string columns into typed values. Malformed input becomes null.

Spark's casts are too lenient (``1d`` is a valid double, ``2025-04`` a valid timestamp), so input is
validated against a regex before every cast.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers commonly written by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "None",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *([+-]?[0-9]++)(?:\.0*+)? *\z"
_NUMBER_PATTERN = r"(?i)\A *[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity) *\z"

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")

_CELL_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_QUOTED_CELL_PATTERN = r'(?s)\A *"(.*)" *\z'


def parse_whole_number(text: Column | str) -> Column:
    """Parse a 64-bit integer, allowing leading zeros and an all-zero fractional part."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_number(text: Column | str) -> Column:
    """Parse a double with optional sign and exponent. Accepts infinity but never returns NaN."""
    return F.when(
        F.rlike(text, F.lit(_NUMBER_PATTERN)), F.trim(text).try_cast("double")
    )


def parse_time(text: Column | str, time_format: str = TIME_FORMAT) -> Column:
    """Parse a valid ``timestamp_ntz`` from text that exactly matches ``time_format``.

    The format may use the fields of ``TIME_FORMAT`` in any order and with any separators.
    Time-of-day fields are optional.
    """
    fields = _TIME_FIELD_PATTERN.findall(time_format)
    if len(set(fields)) < len(fields) or not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(
            f"A time format needs yyyy, MM and dd, and no field twice: {time_format!r}"
        )
    field_patterns = {
        field: "(?!0000)([0-9]{4})" if field == "yyyy" else "([0-9]{2})"
        for field in fields
    }
    group_refs = {field: f"${index}" for index, field in enumerate(fields, 1)}
    pattern = (
        r"\A *"
        + _TIME_FIELD_PATTERN.sub(
            lambda match: field_patterns[match[0]], re.escape(time_format)
        )
        + r" *\z"
    )
    replacement = _TIME_FIELD_PATTERN.sub(
        lambda match: group_refs.get(match[0], "00"), TIME_FORMAT
    )
    normalized = (
        F.trim(text)
        if time_format == TIME_FORMAT
        else F.regexp_replace(text, pattern, replacement)
    )
    return F.when(F.rlike(text, F.lit(pattern)), normalized.try_cast("timestamp_ntz"))


def parse_flag(text: Column | str) -> Column:
    """Parse an anomaly flag as a number truncated toward zero, defaulting to 0 for invalid input."""
    return F.coalesce(parse_number(text).try_cast("int"), F.lit(0))


def is_missing(text: Column | str) -> Column:
    """Check whether a value is null or a null marker. Malformed values do not count as missing."""
    return F.coalesce(F.trim(text).isin(*MISSING_TOKENS), F.lit(True))


def split_cells(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes and unquote each cell."""

    def unquote(cell: Column) -> Column:
        return F.replace(
            F.regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1"), F.lit('""'), F.lit('"')
        )

    raw_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(line, ",")
    )
