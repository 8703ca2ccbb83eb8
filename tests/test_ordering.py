import math
import random
from datetime import datetime, timedelta
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from coopwatch.operators import cuts, ordering
from coopwatch.operators.cuts import SLICE
from coopwatch.runtime import ROWS_PER_TASK
from tests.samples import table
from tests.support import assert_same_rows, rows_of

KEY_DISTRIBUTIONS = {
    "spread": list(range(0, 900, 3)),
    "one key holds half": [5] * 200 + list(range(-100, 100)),
    "few keys": [i % 7 for i in range(300)],
    "all equal": [1] * 200,
    "extremes": [-(2**63), 2**63 - 1, 0] * 50,
    "one row": [4],
    "no rows": [],
}


@pytest.fixture(params=KEY_DISTRIBUTIONS)
def keys(request, as_if_huge) -> list[int]:
    return random.Random(0).sample(
        KEY_DISTRIBUTIONS[request.param], len(KEY_DISTRIBUTIONS[request.param])
    )


def make_keys_df(spark, keys):
    return table(spark, [(key,) for key in keys], {"k": "bigint"})


def test_row_numbers_follow_sort_order(spark, keys):
    numbered_df = ordering.with_row_number(
        make_keys_df(spark, keys), ["k"], "position", start=10
    )
    assert_same_rows(
        numbered_df, [(key, position) for position, key in enumerate(sorted(keys), 10)]
    )


def test_deduplicate_with_row_number(spark, keys):
    numbered_df = ordering.deduplicate_with_row_number(
        make_keys_df(spark, keys), ["k"], "position"
    )
    assert_same_rows(
        numbered_df, [(key, position) for position, key in enumerate(sorted(set(keys)))]
    )


def test_lookback_crosses_slice_boundaries(spark, keys):
    sliced = ordering.slice_by_range(make_keys_df(spark, keys), ["k"], lookback=3)
    lagged_df = ordering.drop_lookback_rows(
        sliced.rows.withColumn("before", F.lag("k", 3).over(sliced.window()))
    )
    assert_same_rows(lagged_df, list(zip(sorted(keys), [None] * 3 + sorted(keys))))


@pytest.mark.parametrize("distinct", [False, True])
def test_hot_key_does_not_create_oversized_slice(spark, configure, distinct):
    configure({ROWS_PER_TASK: 2_000})
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 777, id) AS k")
    labelled_df = ordering.slice_by_range(
        df, ["k"], lookback=4, distinct=distinct
    ).labelled
    assert max(size for _, size in rows_of(labelled_df.groupBy(SLICE).count())) < 3_000


def test_distributed_sample_ranking_gives_same_slice_boundaries(spark, monkeypatch):
    df = spark.range(40_000).selectExpr("if(id % 3 = 0, 777, hash(id) % 9000) AS k")
    single_task_boundaries = cuts.find_slice_boundaries(
        df, ["k"], overlap=4, slice_rows=1_000
    )
    monkeypatch.setattr(cuts, "_SAMPLE_SLICE_ROWS", 2_000)
    assert (
        cuts.find_slice_boundaries(df, ["k"], overlap=4, slice_rows=1_000)
        == single_task_boundaries
    )
    assert single_task_boundaries.n_slices > 15 and single_task_boundaries.crowded


def test_running_total_and_maximum(spark, as_if_huge):
    values = [random.Random(i).randint(-50, i) for i in range(400)]
    sliced = ordering.slice_by_range(
        table(spark, list(enumerate(values)), {"k": "bigint", "v": "bigint"}), ["k"]
    )
    running_df = sliced.rows.select(
        "k", sliced.running_total(F.col("v")), sliced.running_max(F.col("v"), "bigint")
    )
    assert_same_rows(
        running_df, list(zip(range(400), accumulate(values), accumulate(values, max)))
    )


def test_slice_boundaries_handle_edge_case_values(spark, configure):
    configure({ROWS_PER_TASK: 2})
    times = [
        None,
        datetime(1, 1, 1),
        *(datetime(2025, 3, 9, 2, 30) + timedelta(microseconds=n) for n in range(2)),
    ]
    numbers = [None, -math.inf, 0.1, math.nextafter(0.1, 1), math.inf, math.nan]
    sorted_rows = list(product(times, numbers, [None, "${env:HOME}", "\\'\"", "é"]))
    df = table(
        spark, sorted_rows[::-1], {"t": "timestamp_ntz", "x": "double", "s": "string"}
    )
    expected = [(*row, position) for position, row in enumerate(sorted_rows)]
    assert_same_rows(
        ordering.with_row_number(df, ["t", "x", "s"], "position"), expected
    )


def test_rank_top_n(spark):
    top_df = ordering.rank_top_n(
        make_keys_df(spark, [5, 1, 9, 7]).repartition(3), [F.desc("k")], 3, "rank"
    )
    assert rows_of(top_df) == [(1, 9), (2, 7), (3, 5)]


def test_rank_top_n_with_fewer_rows_than_limit(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    top_df = ordering.rank_top_n(make_keys_df(spark, [5, 1, 9, 7]), ["k"], 50, "rank")
    assert rows_of(top_df) == [(1, 1), (2, 5), (3, 7), (4, 9)]
