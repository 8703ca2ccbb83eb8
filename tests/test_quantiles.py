import numpy as np
import pytest

from coopwatch.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    describe,
    exact_quantiles,
)
from coopwatch.runtime import BROADCAST_ROWS, ROWS_PER_TASK
from tests.samples import table
from tests.support import assert_same_rows

SCHEMA = {"name": "string", "x": "double"}
QUANTILE_LEVELS = {
    "top": 1.0,
    "bottom": 0.0,
    "rare": 0.005,
    "nearly_as_rare": 0.0051,
    **QUARTILES,
}


def make_edge_case_groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "smooth": rng.normal(size=60_001),
        "heavy tails": rng.standard_cauchy(20_000),
        "ties": rng.integers(0, 5, 20_000).astype(float),
        "two lumps": np.repeat([1.0, 1e6], 5_000),
        "narrow": 1000 + rng.normal(size=20_000) * 1e-6,
        "around zero": np.array([-0.0, 0.0, 5e-324, -5e-324, 1.0, -1.0] * 50),
        "constant": np.full(300, 27.3),
        **{
            f"size {size}": rng.normal(size=size)
            for size in (1, 2, 3, 4, 201, 1_999, 2_001, 8_001)
        },
    }


@pytest.mark.parametrize(
    "settings",
    [{}, {ROWS_PER_TASK: 3, BROADCAST_ROWS: 2}],
    ids=["two passes", "repeated narrowing"],
)
def test_exact_quantiles_match_numpy(spark, configure, settings):
    configure(settings)
    groups = make_edge_case_groups()
    df = table(
        spark,
        [(name, x) for name, values in groups.items() for x in values.tolist()],
        SCHEMA,
    )
    expected = [
        (name, *np.quantile(values, list(QUANTILE_LEVELS.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df.repartition(7), ["name"], "x", QUANTILE_LEVELS), expected
    )


def test_describe_ignores_nulls_and_keeps_all_null_groups(spark):
    df = table(
        spark, [("some", 1.0), ("some", None), ("some", 4.0), ("none", None)], SCHEMA
    )
    expected = [
        ("some", 2.5, 3, 2, 2.5, 4.5**0.5, 1.0, 4.0),
        ("none", None, 1, 0, None, None, None, None),
    ]
    assert_same_rows(describe(df, ["name"], "x", {"median": 0.5}), expected)


def test_mean_and_std_are_numerically_stable_with_large_offset(spark):
    values = 1e6 + np.random.default_rng(0).normal(size=5_000)
    actual = describe(
        table(spark, [("", x) for x in values.tolist()], SCHEMA), [], "x", QUARTILES
    ).first()
    assert (actual["mean"], actual["std"]) == pytest.approx(
        (values.mean(), values.std(ddof=1)), abs=1e-8, rel=0
    )


def test_exact_quantiles_without_grouping_keys(spark):
    df = table(spark, [("", x) for x in (1.0, 2.0, 4.0, 10.0)], SCHEMA)
    assert_same_rows(
        exact_quantiles(df, [], "x", {"low": 0.005, "median": 0.5}), [(1.015, 3.0)]
    )
    assert_same_rows(exact_quantiles(df.limit(0), [], "x", {"median": 0.5}), [(None,)])


def test_approximate_quantiles_have_bounded_rank_error(spark):
    ranks_df = spark.range(200_000, numPartitions=9).selectExpr(
        "double(id * 7919 % 200000) AS x"
    )
    actual = ranks_df.agg(*approximate_quantiles("x", QUARTILES, 0.001)).first()
    assert list(actual) == pytest.approx([50_000, 100_000, 150_000], abs=200)
