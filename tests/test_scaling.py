import numpy as np
import pytest

from coopwatch.operators import scaling
from coopwatch.schema import FEATURES
from coopwatch.sources.models import load_scaler, save_scaler
from tests.samples import table
from tests.support import assert_same_rows

SCHEMA = dict.fromkeys(FEATURES, "double")


def make_identical_features_df(spark, values):
    return table(spark, [(value,) * len(FEATURES) for value in values], SCHEMA)


def test_scaler_uses_population_standard_deviation(spark):
    features_df = make_identical_features_df(spark, [1.0, 2.0, 3.0])
    zscores_df = scaling.fit_scaler(features_df).transform(features_df)
    assert sorted(row.co2 for row in zscores_df.collect()) == pytest.approx(
        [-1.224745, 0, 1.224745]
    )


def test_constant_feature_scales_to_exactly_zero(spark):
    features_df = spark.range(300_000, numPartitions=2).selectExpr(
        *(f"1211.3D AS {name}" for name in FEATURES)
    )
    scaler = scaling.fit_scaler(features_df)
    assert (set(scaler.mean), set(scaler.std), scaler.n_rows) == (
        {1211.3},
        {1.0},
        300_000,
    )


def test_scaler_round_trip_is_lossless(spark, tmp_path):
    scaler = scaling.Scaler(
        [n / 7 - 1e-300 for n in range(11)], [1e17 / (n + 3) for n in range(11)], 2**40
    )
    for _ in range(2):
        save_scaler(spark, scaler, str(tmp_path / "scaler"))
    assert load_scaler(spark, str(tmp_path / "scaler")) == scaler


def test_rejects_scaler_with_missing_feature(spark):
    with pytest.raises(ValueError, match="exactly one row"):
        scaling.Scaler.from_table(
            scaling.Scaler.identity().to_table(spark).filter("feature_no != 4")
        )


def test_sigma_clipping_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    columns = [rng.standard_t(dof, 1_500) for dof in range(1, 9)]
    columns += [
        np.r_[np.full(1_499, 0.1), 1e9],
        rng.uniform(size=1_500),
        1.02 ** np.arange(-1_500, 0),
    ]
    expected = []
    for name, values in zip(FEATURES, columns):
        n_iter = 0
        while (
            n_iter < 10
            and (
                is_outlier := abs(values - values.mean()) > 3 * values.std() + 1e-9
            ).any()
        ):
            values, n_iter = values[~is_outlier], n_iter + 1
        expected.append(
            (
                name,
                n_iter,
                len(values),
                float(values.mean()),
                float(values.std()) if values.std() >= 1e-9 else 1.0,
            )
        )
    assert {0, 1, 10} <= {row[1] for row in expected}
    assert_same_rows(
        scaling.fit_clipped_scaler(
            table(spark, np.column_stack(columns).tolist(), SCHEMA)
        ),
        expected,
    )


def test_sigma_clipping_returns_no_rows_for_empty_input(spark):
    assert scaling.fit_clipped_scaler(table(spark, [], SCHEMA)).count() == 0


def test_approximate_quartiles_have_bounded_rank_error(spark):
    ranks_df = spark.range(50_000).selectExpr(
        *(f"double(id * 7919 % 50000) AS {name}" for name in FEATURES)
    )
    quartiles = scaling.approximate_feature_quartiles(ranks_df).collect()
    assert {row.feature for row in quartiles} == set(FEATURES)
    for row in quartiles:
        assert (row.n_rows, row.min_value, row.max_value) == (50_000, 0, 49_999)
        assert (row.q1, row.median, row.q3) == pytest.approx(
            (12_500, 25_000, 37_500), abs=50
        )
