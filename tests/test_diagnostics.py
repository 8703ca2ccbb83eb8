import math
from datetime import datetime, timedelta

from coopwatch.operators import diagnostics
from tests.samples import START, Reading, make_valid_readings, table
from tests.support import assert_same_rows


def test_distinguishes_exact_duplicates_conflicting_versions_and_resent_readings(spark):
    later = START + timedelta(hours=1)
    readings_df = table(
        spark,
        [
            Reading(1),
            Reading(1, o2=math.nan),
            Reading(2),
            Reading(2, 5, later),
            Reading(3, co=0.0),
        ],
    )
    assert_same_rows(
        diagnostics.find_duplicate_ids(readings_df),
        [(1, 2, 1, 1, START, START), (2, 2, 2, 2, START, later)],
    )
    assert_same_rows(
        diagnostics.find_resent_readings(readings_df), [(1, START, 1, 2, 3)]
    )


def test_infinities_are_range_checked_but_excluded_from_min_max(spark):
    values = [None, math.nan, -math.inf, 0.0, 100.0, math.inf]
    faults_df = diagnostics.summarize_sensor_faults(
        table(spark, [Reading(1, humedad=x, o2=x, co=x) for x in values])
    )
    counts = [("humedad", 2, 1, 1, 2), ("o2", 2, 0, 0, 4), ("co", 2, 1, 0, 3)]
    expected = [(1, *row, 0.0, 100.0) for row in counts]
    assert_same_rows(faults_df.filter("variable IN ('humedad', 'o2', 'co')"), expected)


def test_stuck_sensor_requires_minimum_count_of_identical_values(spark):
    readings = [
        row._replace(modulo=1, co=7.0, nh3=7.0) for row in make_valid_readings(6)
    ]
    readings[:2] = [
        readings[0]._replace(co=math.nan, nh3=None),
        readings[1]._replace(nh3=math.inf),
    ]
    assert_same_rows(
        diagnostics.find_stuck_sensor_days(table(spark, readings)),
        [(1, START.date(), "co", 7.0, 5)],
    )


def test_reporting_gaps_use_wall_clock_time_and_can_be_open_ended(spark):
    times = {hours: START + timedelta(hours=hours) for hours in (0, 0.5, 24.5, 48.25)}
    readings_df = table(
        spark,
        [Reading(1, 2, times[0]), *(Reading(1, 1, time) for time in times.values())],
    )
    assert_same_rows(
        diagnostics.find_reporting_gaps(readings_df),
        [(1, times[0.5], times[24.5], 24.0), (2, times[0], None, 48.25)],
    )


def test_resend_detection_ignores_invalid_readings(spark):
    assert (
        diagnostics.find_resent_readings(
            table(spark, [Reading(1, co=-1.0), Reading(2, co=-1.0)])
        ).count()
        == 0
    )


def test_stuck_sensor_detection_ignores_duplicates_and_error_codes(spark):
    error_readings = [
        row._replace(modulo=2, temperatura=-127.0) for row in make_valid_readings(6)
    ]
    assert (
        diagnostics.find_stuck_sensor_days(
            table(spark, [Reading(1)] * 5 + error_readings)
        ).count()
        == 0
    )


def test_clock_reset_is_not_a_reporting_gap(spark):
    readings = [
        Reading(1),
        Reading(2, hora=datetime(2000, 1, 1)),
        Reading(3, hora=START + timedelta(hours=1)),
    ]
    assert diagnostics.find_reporting_gaps(table(spark, readings)).count() == 0


def test_lateness_is_measured_against_lower_ids_in_whole_seconds(spark):
    arrivals = [
        (1, 1, 7200),
        (1, 2, 0),
        (2, 1, 7199.5),
        (3, 1, 7189.1),
        (3, 1, 9000),
        (3, 1, 8000),
        (4, 1, 3600),
    ]
    readings = [
        Reading(reading_id, module, START + timedelta(seconds=offset))
        for reading_id, module, offset in arrivals
    ]
    expected = [(1, 6, 2, 5400, 2705.0), (2, 1, 0, None, None)]
    assert_same_rows(diagnostics.lateness_by_module(table(spark, readings)), expected)
