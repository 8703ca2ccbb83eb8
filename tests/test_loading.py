"""Ingestion tests. The CSV files are synthetic and intentionally malformed."""

import os
from datetime import date, datetime, timedelta

import pytest

from coopwatch.cli import main
from coopwatch.plans.feature_table import apply_incremental_load, build_feature_table
from coopwatch.schema import FEATURES_SCHEMA
from coopwatch.sources.csv_files import read_raw_csv
from coopwatch.sources.tables import DatePartitionedTable, FolderTable
from coopwatch.streaming.feed import FileFeed
from coopwatch.streaming.uploads import get_rejected_files, start_upload_loader
from tests import brute_force
from tests.samples import (
    START,
    Reading,
    make_dirty_readings,
    make_valid_readings,
    table,
)
from tests.support import assert_same_rows, list_parquet_files

HEADER = "id_lectura,modulo,hora,temperatura,humedad,o2,co,co2,nh3"
TEN_AM = datetime(2024, 1, 1, 10)

EXPORT_CSV = """\ufeffID_Lectura, Modulo ,HORA,Temperatura,Humedad,O2,CO,CO2,NH3,extra
1,1,2024-01-01 10:00:00,25.5,40,NULL,1800,2900,2200,"two ""lines"",
9,9,2024-01-01 10:00:00,9,9,9,9,9,9,\\"
2,2.0,2024-01-01 10:00:00,abc,null,,1d,NaN,N/A,x
3,M1,2024-01-01 10:00:20,26,41,,1800,2900,2200,x
4,1,not a date,26,41,,1800,2900,2200,x
#5,,2024-01-01 10:00:40,26,41,,1800,2900,2200,x
6,1,2024-01-01 10:00:00,99,41,,-5,1e3
"""

UPLOADS = {
    "plain (copy) 100% a+b.csv": f"\ufeff{HEADER}\r\n1,1,{TEN_AM},25,50,,1800,2000,2200,surplus\r\n"
    f"\r\n{HEADER}\r\n2,1,{TEN_AM},25",
    "shuffled.csv": f'"NOTES, SHIFT",NH3,co2,co,o2,humedad,temperatura, Hora ,modulo,"ID_LECTURA"\n'
    f'"a, ""b""",2200,2000,1800,,50,25.0,{TEN_AM},1.0,"1"\n',
    "lacking.csv": f"id_lectura,Módulo,hora,temperatura,humedad,co,co2,nh3\n3,1,{TEN_AM},25,50,1,1,1\n",
    "twice.csv": f"{HEADER},CO \n4,1,{TEN_AM},25,50,,1,1,1,1\n",
    "header only.csv": HEADER,
}
WHOLE = Reading(1, hora=TEN_AM)
CUT = Reading(2, 1, TEN_AM, 25.0, None, None, None, None, None)
EXPECTED_REJECTED_FILES = [
    ("lacking.csv", "modulo,o2", "", "header"),
    ("twice.csv", "", "co", "header"),
]


def write_files(folder, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_same_named_uploads_in_different_folders_use_their_own_headers(spark, tmp_path):
    swapped = HEADER.replace("temperatura,humedad", "humedad,temperatura")
    uploads = {
        "h 1/export.csv": f"{HEADER}\n1,1,{TEN_AM},25,50",
        "h2/export.csv": f"{swapped}\n2,1,{TEN_AM},50,25",
    }
    feed = FileFeed(
        write_files(tmp_path / "in", uploads | {"h 1/bad.csv": "x", "_x.csv": ""}),
        f"{tmp_path}/state",
        None,
    )
    target = FolderTable(str(tmp_path / "out"))
    start_upload_loader(spark, feed, target).awaitTermination()
    assert_same_rows(
        target.read(spark).select("id_lectura", "temperatura"), [(1, 25.0), (2, 25.0)]
    )
    assert_same_rows(
        get_rejected_files(spark, feed).select("file_name"),
        [("h 1/bad.csv",), ("_x.csv",)],
    )


def test_load_merge_and_extract_can_share_a_folder_in_any_order(spark, tmp_path):
    def run_command(
        command: str, folder: str, temperatures: dict[int, int]
    ) -> list[tuple]:
        lines = [
            HEADER,
            *(
                f"{reading_id},1,0{reading_id}/01/2024,{temp}"
                for reading_id, temp in temperatures.items()
            ),
        ]
        export_dir = write_files(
            tmp_path / f"{command}{max(temperatures)}", {"export.csv": "\n".join(lines)}
        )
        main(
            [command, export_dir, str(tmp_path / folder), "--time-format", "dd/MM/yyyy"]
        )
        return sorted(
            FolderTable(str(tmp_path / folder))
            .read(spark)
            .select("id_lectura", "temperatura")
            .collect()
        )

    assert run_command("load", "readings", {1: 21, 2: 22}) == [(1, 21), (2, 22)]
    assert run_command("merge", "readings", {2: 32, 3: 23}) == [
        (1, 21),
        (2, 32),
        (3, 23),
    ]
    assert run_command("load", "readings", {9: 29}) == [
        (1, 21),
        (2, 32),
        (3, 23),
        (9, 29),
    ]
    main(["extract", str(tmp_path / "readings"), str(tmp_path / "copy")])
    assert run_command("load", "copy", {1: 41}) == [
        (1, 21),
        (1, 41),
        (2, 32),
        (3, 23),
        (9, 29),
    ]
    assert read_raw_csv(spark, str(tmp_path / "copy.figures")).count() == 4


@pytest.mark.parametrize("hours_apart", [1, 17], ids=["dense days", "sparse days"])
def test_incremental_feature_refresh_matches_full_rebuild(spark, tmp_path, hours_apart):
    existing = make_dirty_readings(
        30 * 24 // hours_apart, step=timedelta(hours=hours_apart)
    )
    before_midnight = START + timedelta(days=12, hours=22, minutes=59)
    late = [
        row._replace(hora=before_midnight) for row in make_valid_readings(2, seed=3)
    ]
    batch = [
        *late,
        Reading(5, hora=datetime(1999, 1, 1)),
        existing[-1],
        Reading(6, hora=START + timedelta(days=40)),
    ]
    readings = DatePartitionedTable(str(tmp_path / "readings"))
    features = DatePartitionedTable(str(tmp_path / "features"))
    readings.append(table(spark, existing))
    build_feature_table(table(spark, existing), features)
    files_before = list_parquet_files(tmp_path / "features")

    rewritten_partitions = set()
    for _ in range(2):
        rewritten_partitions |= {
            f"dia={day}"
            for day in apply_incremental_load(table(spark, batch), readings, features)
        }
        assert_same_rows(
            features.read_as(spark, FEATURES_SCHEMA),
            brute_force.history_features(existing + batch),
        )
    untouched_files = {
        path for path in files_before if path.parent.name not in rewritten_partitions
    }
    assert len(untouched_files) >= 12 and untouched_files <= list_parquet_files(
        tmp_path / "features"
    )
