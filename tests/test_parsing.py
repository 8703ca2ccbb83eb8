"""Cell parsing tests. All values are synthetic, and many are intentionally malformed."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coopwatch.functions import parsing
from tests.samples import table
from tests.support import rows_of

CASES = {
    parsing.parse_whole_number: {
        "7": 7,
        " 007 ": 7,
        "+2.000": 2,
        "-200": -200,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "2.5",
                "M1",
                "1e3",
                "４１",
                "1\n",
                "\t1",
                "",
                "1.0.0",
                None,
            ]
        ),
    },
    parsing.parse_number: {
        ".5": 0.5,
        "30.": 30.0,
        " 1e3 ": 1000.0,
        "+2.5E+1": 25.0,
        "inf": math.inf,
        "+INFINITY": math.inf,
        "-Inf": -math.inf,
        **dict.fromkeys(
            [
                "NaN",
                "1d",
                "12f",
                "23,5",
                "0x1F",
                "1 800",
                ".",
                "e3",
                "４１",
                "infinit",
                "1\n",
                "",
                None,
            ]
        ),
    },
    parsing.parse_time: {
        " 2024-02-29 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        **dict.fromkeys(
            [
                "2025-02-30 10:15:00",
                "2025-04-15 24:00:00",
                "2025-04-15 10:15:60",
                "0000-01-01 00:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2025-04-15T10:15:00",
                "2025-04-15",
                "2025-4-15 10:15:00",
                "2025-04-15 10:15:00Z",
                None,
            ]
        ),
    },
    parsing.parse_flag: {
        **dict.fromkeys(["1", " 1", "1.0", "1.7"], 1),
        **dict.fromkeys(
            ["0", "0.9", "-0.5", "x", "1d", "True", "NaN", "inf", "1e99", "", None], 0
        ),
        "2": 2,
        "-1.5": -1,
    },
    parsing.is_missing: {
        **dict.fromkeys([None, "", "  ", " NULL ", "#N/A N/A", "-1.#QNAN"], True),
        **dict.fromkeys(["Null", "none", "0", "--"], False),
    },
    parsing.split_cells: {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        '"a, b",c': ["a, b", "c"],
        '1,"say ""hi""","",x': ["1", 'say "hi"', "", "x"],
        '"' + "long, " * 20_000 + '",end': ["long, " * 20_000, "end"],
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsers_return_expected_values(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cells_df = table(spark, [(cell,) for cell in CASES[function]], {"cell": "string"})
    assert (
        dict(rows_of(cells_df.select("cell", function(F.col("cell")))))
        == CASES[function]
    )


@pytest.mark.parametrize(
    "time_format, good, bad",
    [
        ("dd/MM/yyyy HH:mm", " 09/03/2025 02:30", "30/02/2025 02:30"),
        ("yyyy-MM-ddTHH:mm:ss", "2025-03-09T02:30:00", "2025-03-09 02:30:00"),
        ("HH.mm (yyyyMMdd)", "02.30 (20250309)", "02:30 (20250309)"),
    ],
)
def test_parses_custom_time_formats(spark, time_format, good, bad):
    parsed_df = table(spark, [(good,), (bad,)], {"cell": "string"}).select(
        parsing.parse_time("cell", time_format)
    )
    assert rows_of(parsed_df) == [(datetime(2025, 3, 9, 2, 30),), (None,)]


def test_time_format_requires_year_month_and_day():
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parsing.parse_time("cell", "dd/mm/yyyy")
