import math

import pytest

from coopwatch.operators import reports
from tests.samples import table
from tests.support import assert_same_rows, rows_of


def results(spark, flags, **columns):
    """Build a results DataFrame from anomaly flags and extra columns, numbering rows in input order."""
    dtypes = {"hora": "string", "modulo": "bigint", "id_lectura": "bigint"}
    schema = {
        "row_no": "bigint",
        "anomalia": "string",
        **{name: dtypes.get(name, "double") for name in columns},
    }
    rows = list(zip(range(len(flags)), map(str, flags), *columns.values()))
    return reports.conform_results(table(spark, rows, schema))


def test_results_require_anomaly_flag_column(spark):
    with pytest.raises(ValueError, match="Missing columns: anomalia"):
        reports.conform_results(spark.range(1))


def test_summary_sums_flags_and_rounds_half_to_even(spark):
    metrics = dict(rows_of(reports.summarize_results(results(spark, [2] + [0] * 255))))
    assert metrics == {
        "total": 256,
        "normales": 254,
        "anomalias": 2,
        "porcentaje_anomalias": 0.7812,
    }


def test_sensor_stats_ignore_non_finite_values(spark):
    stats_df = reports.sensor_stats(
        results(spark, [0, 0, 0, 0, 1, 2], co=[1.0, 3.0, math.inf, math.nan, 5.0, None])
    )
    expected = [
        (0, "co", 2, 2.0, 2.0, math.sqrt(2), 1.0, 3.0),
        (1, "co", 1, 5.0, 5.0, None, 5.0, 5.0),
        (2, "co", 0, None, None, None, None, None),
    ]
    assert_same_rows(stats_df, expected)


def test_approximate_quartiles_ignore_non_finite_values(spark):
    co = [1.0, 2.0, 3.0, 4.0, 5.0, math.inf, None]
    df = results(spark, [0] * 6 + [1], co=co, anomaly_score=[math.nan] * 6 + [-1.0])
    expected = [
        (0, "co", 5, 1.0, 2.0, 3.0, 4.0, 5.0),
        (1, "anomaly_score", 1, *[-1.0] * 5),
    ]
    assert_same_rows(reports.approximate_quartiles(df), expected)


def test_missing_scores_rank_last(spark):
    df = results(
        spark, [1, 1, 1, 1, 0], anomaly_score=[math.nan, 0.3, None, -math.inf, -9.0]
    )
    assert [row.row_no for row in reports.get_top_anomalies(df).collect()] == [
        3,
        1,
        0,
        2,
    ]


def test_episode_can_span_multiple_slices(spark, as_if_huge):
    flags = [1] * 250 + [2, 1, 1] + [1] * 20
    times = (
        ["2025-01-06 10:00:00"] * 252
        + ["2025-02-01 00:00:00"]
        + ["2025-01-01 00:00:00"] * 19
        + ["never"]
    )
    df = results(
        spark,
        flags,
        modulo=[1] * 253 + [2] * 20,
        hora=times,
        anomaly_score=[-math.inf] * 272 + [-1.0],
    )
    episodes_df = reports.find_anomaly_episodes(df).select(
        "modulo", "first_row_no", "cantidad", "lowest_score"
    )
    assert_same_rows(
        episodes_df, [(1, 0, 250, None), (1, 251, 2, None), (2, 253, 19, None)]
    )


def test_dominant_feature_is_first_with_largest_finite_absolute_zscore(spark):
    flagged_df = results(spark, [1, 1, 1, 1], id_lectura=[None] * 4, modulo=[None] * 4)
    schema = {"row_no": "bigint", "co": "double", "co2": "double"}
    zscores_df = table(
        spark, [(0, -2.0, 2.0), (1, math.inf, 0.5), (2, math.nan, None)], schema
    )
    actual_df = reports.find_dominant_feature(flagged_df, zscores_df).select(
        "row_no", "feature", "zscore"
    )
    assert_same_rows(
        actual_df, [(0, "co", -2.0), (1, "co2", 0.5), (2, None, None), (3, None, None)]
    )


def test_only_numeric_zscore_columns_are_treated_as_features(spark):
    schema = dict.fromkeys(["row_no", "co", "wind.speed", "note", "anomalia"], "string")
    zscores_df = reports.conform_zscores(
        table(spark, [("0", "x", "-3", "ok", "1"), ("1", "2", "NaN", "7", "0")], schema)
    )
    actual_df = reports.deviation_by_feature(results(spark, [1, 1]), zscores_df)
    assert rows_of(actual_df) == [("wind.speed", 3.0, 1), ("co", 2.0, 2)]
