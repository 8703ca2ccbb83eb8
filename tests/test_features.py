import math
from datetime import datetime

import pytest

from coopwatch.operators import cleaning, features
from coopwatch.schema import FEATURES_SCHEMA, READINGS_SCHEMA
from tests import brute_force
from tests.samples import (
    SKEW_KINDS,
    Reading,
    make_dirty_readings,
    make_valid_readings,
    table,
    with_skew,
)
from tests.support import assert_same_rows, rows_of

# Covers a duplicate (ID 2), a timestamp tie (2 and 3), boundary values (1 and 5) and invalid rows (4 and 7).
SHORT_SERIES = [
    Reading(1, 1, datetime(2024, 1, 1, 23, 57), 15.0, 0.0, None, 0.0, 100.0, 0.0),
    Reading(2, 2, datetime(2024, 1, 1, 23, 58), 21.0, 50.0, None, 10.0, 200.0, 5.0),
    Reading(2, 2, datetime(2024, 1, 1, 23, 58), 21.0, 50.0, math.nan, 10.0, 200.0, 5.0),
    Reading(3, 1, datetime(2024, 1, 1, 23, 58), 24.0, 50.0, None, 10.0, 300.0, 5.0),
    Reading(4, 2, datetime(2024, 1, 1, 23, 59), 45.1, 50.0, 20.5, 10.0, 900.0, 5.0),
    Reading(5, 1, datetime(2024, 1, 2, 0, 0), 45.0, 100.0, None, 10.0, 400.0, 5.0),
    Reading(6, 2, datetime(2024, 1, 2, 0, 1), 20.0, 40.0, None, 10.0, 500.0, 5.0),
    Reading(7, 1, datetime(2024, 1, 2, 0, 2), 22.0, 40.0, None, -1.0, 900.0, 5.0),
    Reading(8, 2, datetime(2024, 1, 4, 5, 0), 30.0, 60.0, None, 10.0, 1100.0, 5.0),
]


def compute_features(spark, readings, per_module=False):
    return features.history_features(table(spark, readings), per_module).select(
        *FEATURES_SCHEMA
    )


def test_features_match_hand_computed_values(spark):
    features_df = compute_features(spark, SHORT_SERIES).drop(
        "modulo", "hora", "temperatura", "humedad", "co", "co2", "nh3"
    )
    expected = [
        (2, 18.0, 150.0, 6.0, 100.0, 23, 1050.0),
        (3, 20.0, 200.0, 3.0, 100.0, 23, 1200.0),
        (5, 26.25, 250.0, 21.0, 100.0, 0, 4500.0),
        (6, 25.0, 300.0, -25.0, 100.0, 0, 800.0),
        (8, 28.0, 500.0, 10.0, 600.0, 5, 1800.0),
    ]
    assert_same_rows(features_df, expected)


def test_funnel_and_null_profile(spark):
    readings_df = table(spark, SHORT_SERIES)
    counts = features.cleaning_counts(
        readings_df, features.derive_features(readings_df)
    )
    expected_stages = [
        (1, "loaded", 9),
        (2, "distinct", 8),
        (3, "valid", 6),
        (4, "complete", 5),
    ]
    assert rows_of(features.cleaning_funnel(counts)) == expected_stages
    null_counts_df = features.null_profile(counts).filter("n_missing > 0")
    assert_same_rows(
        null_counts_df, [("delta_temp", 6, 1), ("delta_co2", 6, 1), ("o2", 8, 7)]
    )


def test_funnel_counts_are_zero_for_empty_table(spark):
    empty_df = table(spark, [])
    funnel_df = features.cleaning_funnel(
        features.cleaning_counts(empty_df, features.derive_features(empty_df))
    )
    assert [row.n_rows for row in funnel_df.collect()] == [0, 0, 0, 0]


def test_infinite_co2_drops_only_current_and_next_row(spark):
    readings = make_valid_readings(8)
    readings[2] = readings[2]._replace(co2=math.inf)
    assert sorted(
        row.id_lectura for row in compute_features(spark, readings).collect()
    ) == [2, 5, 6, 7, 8]


def test_readings_with_null_id_module_or_timestamp_are_ignored(spark):
    null_key_rows = [Reading(None), Reading(0, modulo=None), Reading(0, hora=None)]
    assert_same_rows(
        compute_features(spark, SHORT_SERIES + null_key_rows),
        compute_features(spark, SHORT_SERIES),
    )


@pytest.mark.parametrize("crowd", SKEW_KINDS)
def test_partitioned_features_match_brute_force_on_skewed_data(
    spark, as_if_huge, crowd
):
    readings = with_skew(make_dirty_readings(400), crowd)
    assert_same_rows(
        compute_features(spark, readings), brute_force.history_features(readings)
    )
    expected_per_module = brute_force.per_module(brute_force.history_features, readings)
    assert_same_rows(
        compute_features(spark, readings, per_module=True), expected_per_module
    )


def test_values_join_back_to_source_reading_despite_duplicate_ids(spark):
    readings_df = table(spark, with_skew(make_dirty_readings(200), "id_lectura"))
    features_df = features.history_features(readings_df).selectExpr(
        "*", "co2 AS carried"
    )
    joined_df = features.attach_to_readings(features_df, readings_df, ["carried"])
    assert_same_rows(
        joined_df.select("id_lectura", "co2", "carried"),
        features_df.select("id_lectura", "co2", "carried"),
    )


def test_standardize_readings_normalizes_column_names_and_types(spark):
    readings_df = table(spark, SHORT_SERIES).drop("o2")
    raw_df = readings_df.selectExpr(
        *(f"string({name}) AS ` {name.upper()} `" for name in readings_df.columns)
    )
    standardized_df = cleaning.standardize_readings(raw_df)
    assert dict(standardized_df.dtypes) == READINGS_SCHEMA
    assert_same_rows(standardized_df.drop("o2"), readings_df)


def test_standardize_readings_raises_on_unparseable_timestamp(spark):
    raw_df = table(
        spark,
        [Reading(7, hora="soon", temperatura=-127.0)],
        {**READINGS_SCHEMA, "hora": "string"},
    )
    with pytest.raises(ValueError, match="Reading 7 .* 'soon'"):
        cleaning.standardize_readings(raw_df)
