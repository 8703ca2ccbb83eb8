import csv
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from coopwatch.runtime import BROADCAST_ROWS, ROWS_PER_TASK
from coopwatch.schema import READINGS_SCHEMA, SCORED_READINGS_SCHEMA
from coopwatch.sources import files
from coopwatch.sources.csv_files import read_raw_csv, read_typed, write_csv
from coopwatch.sources.log_tables import AlertLog, log_alerts
from coopwatch.sources.tables import DatePartitionedTable, FolderTable
from tests.samples import START, Reading, make_dirty_readings, table
from tests.support import assert_same_rows, list_parquet_files, rows_of

THREE_DAY_READINGS = [
    Reading(day, hora=datetime(2025, 3, day, 23, 30)) for day in (1, 2, 3)
]


def make_anomalous_readings(spark, ids):
    return table(
        spark,
        [(n, 7, START, 25.1, 50.0, 1.0, 2.0, 3.0, 1, -0.1) for n in ids],
        SCORED_READINGS_SCHEMA,
    )


def test_rewrite_days_replaces_or_clears_only_target_partitions(spark, tmp_path):
    daily_table = DatePartitionedTable(str(tmp_path / "daily"))
    daily_table.append(table(spark, THREE_DAY_READINGS))
    first_day_files = list_parquet_files(tmp_path / "daily" / "dia=2025-03-01")
    daily_table.rewrite_days(
        table(spark, [THREE_DAY_READINGS[2]._replace(co=1.0)]),
        [date(2025, 3, 2), date(2025, 3, 3)],
    )
    assert_same_rows(
        daily_table.read_as(spark, READINGS_SCHEMA),
        [THREE_DAY_READINGS[0], THREE_DAY_READINGS[2]._replace(co=1.0)],
    )
    assert list_parquet_files(tmp_path / "daily" / "dia=2025-03-01") == first_day_files


def test_overwrite_drops_stale_partitions(spark, configure, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    daily_table = DatePartitionedTable(str(tmp_path / "daily"))
    for rows in (THREE_DAY_READINGS, THREE_DAY_READINGS[:1]):
        daily_table.overwrite(table(spark, rows))
    assert daily_table.days(spark) == [date(2025, 3, 1)]


def test_rejects_mixed_partitioned_and_unpartitioned_layout(spark, tmp_path):
    daily_table = DatePartitionedTable(str(tmp_path / "daily"))
    daily_table.append(table(spark, THREE_DAY_READINGS))
    table(spark, THREE_DAY_READINGS).write.parquet(daily_table.path, mode="append")
    with pytest.raises(ValueError, match="beside its daily folders"):
        daily_table.recover(spark)


def test_interrupted_rewrite_recovers_from_journal(spark, tmp_path, monkeypatch):
    readings_table = FolderTable(str(tmp_path / "readings"))
    readings_table.append(table(spark, THREE_DAY_READINGS))

    def truncate_then_fail(self, df):
        df.limit(0).write.parquet(self.path, mode="overwrite")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FolderTable, "overwrite", truncate_then_fail)
        readings_table.rewrite(readings_table.read(spark).filter("id_lectura > 1"))
    with pytest.raises(RuntimeError, match="unfinished"):
        readings_table.rewrite(readings_table.read(spark))
    readings_table.recover(spark)
    assert_same_rows(readings_table.read(spark), THREE_DAY_READINGS[1:])

    readings_table.append(table(spark, THREE_DAY_READINGS[:1]))
    readings_table.recover(spark)
    assert_same_rows(readings_table.read(spark), THREE_DAY_READINGS)


def test_overwrite_rejects_path_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        FolderTable(str(tmp_path)).overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / "notes.txt"))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_single_unrelated_file_among_part_files_blocks_overwrite(spark, tmp_path):
    for trial in range(6):
        output_dir = tmp_path / str(trial)
        output_dir.mkdir()
        for name in [
            *(f"part-{part:05}" for part in range(400)),
            f"thesis-{trial}.txt",
        ]:
            (output_dir / name).touch()
        with pytest.raises(FileExistsError, match="thesis"):
            files.validate_overwrite_path(spark, str(output_dir))


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"cursor": 12')
    assert files.read_json(spark, str(tmp_path / "note.json")) is None


def test_csv_round_trip_preserves_values(spark, tmp_path):
    readings_df = table(
        spark,
        [
            *make_dirty_readings(200),
            Reading(1, hora=datetime(2025, 3, 9, 2, 30, 0, 120), co=1 / 3),
        ],
    )
    for _ in range(2):
        write_csv(readings_df, str(tmp_path / "csv"))
    assert_same_rows(
        read_typed(spark, str(tmp_path / "csv"), READINGS_SCHEMA), readings_df
    )


def test_row_numbers_follow_file_order_across_partitions(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    for name, values in {"a.csv": range(50), "b.csv": range(50, 600)}.items():
        (tmp_path / name).write_text("\n".join([" N ", *map(str, values)]))
    raw_df = read_raw_csv(spark, str(tmp_path), position="row_no")
    assert raw_df.columns == ["row_no", "n"]
    assert_same_rows(raw_df, [(i, str(i)) for i in range(600)])


def test_single_multiline_csv_is_split_across_partitions(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
            ROWS_PER_TASK: 50,
        }
    )
    rng = random.Random(0)
    notes = [
        "plain",
        "",
        '5" pipe',
        '"a,b"',
        '"a\nb"',
        '"""\n\n1,x\n"""',
        '"x\n"""',
        '"' + "long\n" * 130 + '"',
    ]
    lines = [
        f"{i},{rng.choice(notes[:-1])},{rng.choices(notes, [9] * 7 + [1])[0]}"
        for i in range(200)
    ]
    (tmp_path / "one.csv").write_text(
        "\r\n".join(['n,"first\nnote",other', *lines, "", ""]), newline=""
    )
    raw_df = read_raw_csv(spark, str(tmp_path / "one.csv"), position="row_no")
    assert raw_df.columns == ["row_no", "n", "first\nnote", "other"]
    expected = [
        (i, *(cell or None for cell in row)) for i, row in enumerate(csv.reader(lines))
    ]
    assert_same_rows(raw_df, expected)
    assert (
        read_raw_csv(spark, str(tmp_path / "one.csv"))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


@pytest.mark.parametrize(
    "block_bytes, broadcast_rows", [(23, 1_000), (150, 2), (1 << 20, 1_000)]
)
def test_records_are_reassembled_across_block_and_batch_boundaries(
    spark, configure, tmp_path, block_bytes, broadcast_rows
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    configure(
        {
            BROADCAST_ROWS: broadcast_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )
    rng = random.Random(block_bytes)
    header = ["n", "a note with a name\nthat is longer\nthan a block"]
    notes = ["plain", "a\nb", '"\n\n"', 'é,"x"\n1,"', "\n", "long line\n" * 20]
    records = [(str(i), rng.choices(notes, [5] * 5 + [1])[0]) for i in range(45)]
    for i in range(3):
        with open(tmp_path / f"{i}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([[], header, *records[i::3]])
    raw_df = read_raw_csv(spark, str(tmp_path))
    assert raw_df.columns == header
    assert_same_rows(raw_df, records)


def test_records_within_block_are_reassembled_without_shuffle(spark, tmp_path):
    (tmp_path / "one.csv").write_text('n,note\n1,"a\nb"\n2,c')
    raw_df = read_raw_csv(spark, str(tmp_path))
    assert (
        "hashpartitioning" not in raw_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(raw_df, [("1", "a\nb"), ("2", "c")])


@pytest.mark.parametrize("second_file", ["n\n3", 'n\n3"'])
def test_unclosed_quote_at_end_of_file_raises(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text('n\n"1\n2')
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="Unclosed quote in .*a.csv"):
        read_raw_csv(spark, str(tmp_path))


def test_alert_log_is_not_reread_on_subsequent_appends(spark, tmp_path, monkeypatch):
    log = AlertLog(FolderTable(str(tmp_path / "alerts")))
    log_alerts(make_anomalous_readings(spark, [1]), log)
    monkeypatch.setattr(FolderTable, "read_as", None)
    assert [
        log_alerts(make_anomalous_readings(spark, ids), log)
        for ids in ([], [2, 3], [4])
    ] == [0, 2, 1]
    assert_same_rows(
        log.table.read(spark).select("id", "id_lectura"), [(i, i) for i in (1, 2, 3, 4)]
    )
