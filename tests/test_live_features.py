from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coopwatch.functions.lookback import find_predecessors
from coopwatch.operators.cycles import Cycles
from coopwatch.operators.live_features import get_latest_context, derive_live_features
from tests import brute_force
from tests.samples import (
    SKEW_KINDS,
    START,
    Reading,
    make_dirty_readings,
    make_valid_readings,
    table,
    with_skew,
)
from tests.support import assert_same_rows, rows_of


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-3, 12), min_size=1, max_size=40), st.integers(0, 5))
def test_predecessors_are_nearest_rows_within_lookback(arrivals, lookback):
    actual = find_predecessors(np.array(arrivals), lookback, depth=3)
    for i, arrival in enumerate(arrivals):
        candidates = [
            j
            for j in reversed(range(i))
            if arrival - lookback <= arrivals[j] <= arrival
        ]
        assert actual[:, i].tolist() == [*candidates, -1, -1, -1][:3]


def test_late_reading_uses_earlier_rows_without_changing_existing_features(spark):
    minutes_and_degrees = [(0, 15.0), (10, 21.0), (5, 17.0)]
    readings = [
        Reading(n, 1, START + timedelta(minutes=m), t)
        for n, (m, t) in enumerate(minutes_and_degrees)
    ]
    features_df = derive_live_features(table(spark, readings)).select(
        "id_lectura", "temp_ma5", "delta_temp"
    )
    assert_same_rows(features_df, [(0, 15.0, 0.0), (1, 18.0, 6.0), (2, 16.0, 2.0)])


@pytest.mark.parametrize("n_invalid, delta", [(49, 5.0), (50, 0.0)])
def test_invalid_readings_count_toward_context_limit(spark, n_invalid, delta):
    invalid_readings = [
        Reading(reading_id, humedad=None) for reading_id in range(1, n_invalid + 1)
    ]
    readings_df = table(
        spark, [Reading(0, temperatura=20.0), *invalid_readings, Reading(99)]
    )
    assert (
        derive_live_features(readings_df).filter("id_lectura = 99").first().delta_temp
        == delta
    )


def test_context_carries_across_chunk_boundaries(spark):
    readings = make_dirty_readings(4_200)
    assert_same_rows(
        derive_live_features(table(spark, readings)),
        brute_force.live_features(readings),
    )


@pytest.mark.parametrize("crowd", SKEW_KINDS)
def test_sliced_features_match_brute_force_on_skewed_data(spark, as_if_huge, crowd):
    readings = with_skew(make_dirty_readings(400), crowd)
    assert_same_rows(
        derive_live_features(table(spark, readings)),
        brute_force.live_features(readings),
    )
    expected_per_module = brute_force.per_module(brute_force.live_features, readings)
    assert_same_rows(
        derive_live_features(table(spark, readings), per_module=True),
        expected_per_module,
    )


def test_handles_consecutive_ids_with_many_rows_each(spark, as_if_huge):
    readings = [
        row._replace(id_lectura=i * 7 % 61)
        for i, row in enumerate(make_dirty_readings(600))
    ]
    assert_same_rows(
        derive_live_features(table(spark, readings)),
        brute_force.live_features(readings),
    )


@pytest.mark.parametrize("per_module", [False, True])
def test_latest_context_gives_same_features_as_full_history(spark, per_module):
    readings_df = table(spark, make_dirty_readings(400))
    is_new = readings_df.id_lectura > 300 * 1_500_000_000
    context_df = get_latest_context(readings_df.filter(~is_new), per_module)
    assert context_df.count() < readings_df.filter(~is_new).count()
    expected_df = derive_live_features(readings_df, per_module=per_module).filter(
        f"id_lectura > {300 * 1_500_000_000}"
    )
    assert_same_rows(
        derive_live_features(readings_df.filter(is_new), context_df, per_module),
        expected_df,
    )


def test_per_module_context_avoids_deduplicating_all_ids(spark, monkeypatch):
    module_expr = (
        "CASE WHEN id < 80 THEN 7 WHEN id < 200 THEN 8 ELSE id div 2 % 2 END AS modulo"
    )
    readings_df = spark.range(40_000).selectExpr("id div 2 AS id_lectura", module_expr)
    distinct = type(readings_df).distinct
    input_counts = []
    monkeypatch.setattr(
        type(readings_df),
        "distinct",
        lambda df: input_counts.append(df.count()) or distinct(df),
    )
    expected_df = readings_df.filter(
        "id_lectura < 40 OR id_lectura BETWEEN 50 AND 99 OR id_lectura >= 19900"
    )
    assert_same_rows(get_latest_context(readings_df, per_module=True), expected_df)
    assert sum(input_counts) < 1_000


@pytest.mark.parametrize(
    "crowd, ids_per_cycle, cursor",
    [("copies", 70, 0), ("id_lectura", 20, 10**11), ("hora", 50, -(10**12))],
)
def test_polling_cycles_match_brute_force(
    spark, as_if_huge, crowd, ids_per_cycle, cursor
):
    readings = with_skew(make_dirty_readings(300), crowd)
    passes = Cycles.after(
        table(spark, readings), cursor, ids_per_cycle, cycles_per_pass=8
    )
    actual = [
        row for cycles in passes for row in rows_of(cycles.features().drop("cycle_no"))
    ]
    assert_same_rows(
        actual, brute_force.polled_features(readings, ids_per_cycle, cursor)
    )


def test_metrics_include_cycles_without_valid_readings(spark):
    readings = [
        row._replace(co=-1.0) if 60 < row.id_lectura <= 120 else row
        for row in make_valid_readings(180)
    ]
    (cycles,) = Cycles.after(
        table(spark, [Reading(-5), *readings]), cursor=0, ids_per_cycle=60
    )
    metrics_df = cycles.metrics(
        cycles.features().selectExpr("*", "int(id_lectura = 130) AS anomalia")
    )
    assert_same_rows(
        metrics_df,
        [
            (1, 1, 60, 60, 1, 60, 0),
            (2, 61, 120, 60, 50, 0, 0),
            (3, 121, 180, 60, 50, 60, 1),
        ],
    )
