"""Tests for queries that train models. Training is randomized, so these check invariants rather than exact values."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from coopwatch.queries import features_sql, training
from tests.support import TOLERANCE, assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    return cache(lambda query: query(spark, data_dir).toArrow())


@pytest.fixture(scope="module")
def shuffled_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("shuffled")
    for name in ("readings.parquet", "zscore_archive.parquet"):
        arrow_table = pq.read_table(f"{data_dir}/{name}")
        pq.write_table(
            arrow_table.take(np.random.default_rng(0).permutation(len(arrow_table))),
            output_dir / name,
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query, features, is_per_module",
    [
        (training.detect_anomalies, features_sql.SERIES_FEATURES, False),
        (training.detect_on_module_series, features_sql.MODULE_FEATURES, False),
        (training.detect_by_module, features_sql.MODULE_FEATURES, True),
    ],
    ids=["one series", "module series", "module models"],
)
def test_scores_all_feature_rows_and_flags_half_a_percent(
    data_dir, result_of, query, features, is_per_module
):
    scored = result_of(query)
    readings = scored.drop_columns(["anomalia", "anomaly_score"])
    assert_same_rows(
        readings, run_sql(data_dir, features).select(readings.column_names)
    )

    keyed_rows = [
        (row["modulo"] if is_per_module else None, row) for row in scored.to_pylist()
    ]
    anomaly_counts = Counter(key for key, row in keyed_rows if row["anomalia"])
    # Rows whose raw score equals the offset are not flagged. This always applies to both rows of a two-row module.
    tie_counts = Counter(key for key, row in keyed_rows if row["anomaly_score"] == 0)
    for key, n_rows in Counter(key for key, _ in keyed_rows).items():
        assert (
            anomaly_counts[key]
            <= math.ceil(0.005 * (n_rows - 1))
            <= anomaly_counts[key] + tie_counts[key]
        )


@pytest.mark.parametrize(
    "query",
    [training.detect_anomalies, training.detect_by_module, training.forest_fit],
    ids=lambda q: q.__name__,
)
def test_results_are_independent_of_row_order(spark, shuffled_dir, result_of, query):
    assert_same_rows(query(spark, shuffled_dir), result_of(query))


def test_first_refit_removes_anomalies_flagged_in_training(result_of):
    detected = result_of(training.detect_anomalies)
    removed = result_of(training.refit_without_anomalies)
    first_round_rows = [(*row[:3], row[-1]) for row in rows_of(removed) if row[-2] == 1]
    assert_same_rows(
        first_round_rows,
        [(*row[:3], row[-1]) for row in rows_of(detected) if row[-2] == 1],
    )


def test_training_scores_are_within_seed_stability_range(result_of):
    score_ranges = {}
    for *key, _, min_score, _, max_score in rows_of(result_of(training.seed_stability)):
        score_ranges.setdefault(tuple(key), []).append(
            (min_score - TOLERANCE, max_score + TOLERANCE)
        )
    for row in rows_of(result_of(training.detect_anomalies)):
        assert any(
            min_score <= row[-1] <= max_score
            for min_score, max_score in score_ranges[row[:3]]
        )


def test_backtest_covers_weeks_with_enough_prior_week_training_rows(
    data_dir, result_of
):
    expected_sql = f"""
        WITH weeks AS (
            SELECT date_trunc('week', hora)::DATE AS monday, count(*) AS n
            FROM ({features_sql.SERIES_FEATURES}) GROUP BY monday)
        SELECT later.monday AS week_start, earlier.n AS n_train, later.n AS n_scored
        FROM weeks later JOIN weeks earlier ON earlier.monday + 7 = later.monday WHERE earlier.n >= 256"""
    expected = run_sql(data_dir, expected_sql)
    assert_same_rows(
        result_of(training.weekly_retrain_backtest).select(expected.column_names),
        expected,
    )


def test_node_table_contains_complete_forest(result_of):
    nodes = rows_of(result_of(training.forest_fit))
    sizes = {(tree, node): n_rows for tree, node, _, _, n_rows in nodes}
    assert {
        tree: n_rows for (tree, node), n_rows in sizes.items() if node == 1
    } == dict.fromkeys(range(100), 256)
    for tree, node, feature, _, n_rows in nodes:
        child_sizes = [
            sizes[tree, child]
            for child in (2 * node, 2 * node + 1)
            if (tree, child) in sizes
        ]
        assert (len(child_sizes), sum(child_sizes)) == (
            (0, 0) if feature == -1 else (2, n_rows)
        )
