import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest

from coopwatch.functions import trees
from coopwatch.operators import evaluation
from coopwatch.operators.features import history_features
from coopwatch.operators.forest import Forest, ForestSettings, Model, fit_forests, train
from coopwatch.operators.model_family import train_family
from coopwatch.operators.scaling import Scaler
from coopwatch.runtime import materialize
from coopwatch.schema import FEATURES_SCHEMA, FEATURES
from coopwatch.sources.models import ModelStore, ModuleModelStore
from tests import brute_force
from tests.samples import Reading, make_valid_readings, table
from tests.support import assert_same_rows, rows_of

SPIKES = {300, 900, 1_500}


def expected_anomaly_count(n_rows: int) -> int:
    return math.ceil(0.005 * (n_rows - 1))


def select_predictions(scored_df):
    return scored_df.select("id_lectura", "anomalia", "anomaly_score")


@pytest.fixture(scope="module")
def features(spark):
    """Features for three weeks of readings, including three outliers that spike on several sensors."""
    spike = {"temperatura": 44.0, "co": 9_000.0, "co2": 40_000.0}
    readings = make_valid_readings(2_000, step=timedelta(minutes=15))
    readings = [
        row._replace(**spike) if row.id_lectura in SPIKES else row for row in readings
    ]
    return materialize(history_features(table(spark, readings)))


@pytest.fixture(scope="module")
def trained(features):
    return train(features)


def test_flags_half_percent_of_rows_including_injected_spikes(trained):
    flagged_ids = {
        row.id_lectura for row in trained[1].filter("anomalia = 1").collect()
    }
    assert len(flagged_ids) == expected_anomaly_count(1_999)
    assert SPIKES <= flagged_ids


def test_detects_holdout_anomaly_with_few_false_positives(spark, trained):
    readings = make_valid_readings(1_000, seed=5, step=timedelta(minutes=15))
    readings[500] = readings[500]._replace(
        temperatura=15.0, humedad=2.0, co2=30_000.0, nh3=9_000.0
    )
    scored_df = trained[0].score(history_features(table(spark, readings)))
    flagged_ids = {row.id_lectura for row in scored_df.filter("anomalia = 1").collect()}
    assert 501 in flagged_ids and len(flagged_ids) < 20


def test_scores_match_brute_force(trained):
    model, scored_df = trained
    rows = rows_of(scored_df.select(*FEATURES_SCHEMA, "anomaly_score").limit(150))
    assert [row[-1] for row in rows] == pytest.approx(
        brute_force.anomaly_scores(model, rows), abs=1e-12
    )


def test_score_ranks_correlate_with_reference_isolation_forest(trained):
    scored = np.array(rows_of(trained[1].select(*FEATURES, "anomaly_score")))
    points = scored[:, :-1]
    rng = np.random.default_rng(7)
    depths = np.zeros(len(points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_features):
            depths[indices] += depth + brute_force.average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(
            sample[:, feature].min(), np.nextafter(sample[:, feature].max(), -np.inf)
        )
        for op in (np.less_equal, np.greater):
            sample_mask = op(sample[:, feature], threshold)
            point_mask = op(points[indices, feature], threshold)
            grow_tree(sample[sample_mask], indices[point_mask], depth + 1)

    for _ in range(100):
        grow_tree(rng.choice(points, 256, replace=False), np.arange(len(points)), 0)
    assert (
        np.corrcoef(depths.argsort().argsort(), scored[:, -1].argsort().argsort())[0, 1]
        > 0.9
    )


def test_training_is_independent_of_row_order_and_partitioning(features, trained):
    shuffled_df = materialize(features.repartition(5, "co").sortWithinPartitions("nh3"))
    assert_same_rows(
        select_predictions(train(shuffled_df)[1]), select_predictions(trained[1])
    )


def test_sampling_is_uniform_when_table_exceeds_sample_pool(spark):
    constant_exprs = (f"0D AS {name}" for name in FEATURES[1:])
    df = spark.range(300_000).selectExpr(
        "id", "double(id >= 200000) AS temperatura", *constant_exprs
    )
    (forest,) = fit_forests(df, 300_000, "id", ForestSettings(), [42])
    last_third_counts = forest.nodes["n_rows"][forest.nodes["node_no"] == 3]
    assert last_third_counts.mean() == pytest.approx(256 / 3, abs=3)
    assert last_third_counts.std() == pytest.approx(math.sqrt(256 * 2 / 9), abs=2)


@pytest.mark.parametrize("n_rows", [1, 300])
def test_identical_rows_are_never_flagged(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id", *(f"27.3D AS {name}" for name in FEATURES)
    )
    assert set(
        rows_of(train(df, identity="id")[1].select("anomalia", "anomaly_score"))
    ) == {(0, 0.0)}


@pytest.mark.parametrize("scaler", [None, Scaler.identity()])
def test_training_on_empty_input_raises(features, scaler):
    with pytest.raises(ValueError, match="no complete feature row"):
        train(features.limit(0), scaler=scaler)


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"max_samples": 10**6}, {"contamination": 0.0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)


def test_saved_model_reproduces_scores_exactly(spark, features, trained, tmp_path):
    model, scored_df = trained
    store = ModelStore(str(tmp_path))
    assert (
        store.save(spark, replace(model, score_offset=-0.9, per_module=True)).model_id
        == 1
    )
    assert store.save(spark, model).model_id == 2
    deployed, previous = store.load_last_two(spark)
    assert (
        previous.score_offset,
        previous.per_module,
        deployed.per_module,
        deployed.seed,
    ) == (-0.9, True, False, 42)
    assert sorted(rows_of(select_predictions(deployed.score(features)))) == sorted(
        rows_of(select_predictions(scored_df))
    )


def test_partial_save_is_not_deployed_and_its_id_is_not_reused(
    spark, trained, tmp_path
):
    store = ModelStore(str(tmp_path))
    orphan_nodes_df = spark.range(1).selectExpr(
        "1L AS model_id", "0 AS tree_no", "1 AS node_no"
    )
    orphan_nodes_df.write.parquet(str(tmp_path / "model_nodes.parquet"))
    with pytest.raises(LookupError):
        store.load(spark)
    assert store.save(spark, trained[0]).model_id == 2


def test_votes_across_seeds(features, trained):
    votes = (
        evaluation.vote_across_seeds(features)
        .join(select_predictions(trained[1]), "id_lectura")
        .collect()
    )
    assert sum(row.votes for row in votes) == 5 * expected_anomaly_count(1_999)
    for row in votes:
        assert (row.votes == 0, row.votes == 5) == (
            row.min_score >= 0,
            row.max_score < 0,
        )
        assert row.min_score < row.mean_score < row.max_score
        assert row.min_score - 1e-12 <= row.anomaly_score <= row.max_score + 1e-12
        assert row.votes == 5 or row.id_lectura not in SPIKES


def test_iterative_detection_removes_half_percent_per_round(features, trained):
    model, result_df = evaluation.detect_anomalies_iteratively(features)
    rows, n_remaining = result_df.collect(), 1_999
    assert len(rows) == n_remaining
    assert all(
        (row.anomaly_score < 0) == (row.flagged_round is not None) for row in rows
    )
    for round_no in (1, 2, 3):
        assert sum(
            row.flagged_round == round_no for row in rows
        ) == expected_anomaly_count(n_remaining)
        last_train_size = n_remaining
        n_remaining = n_remaining - expected_anomaly_count(n_remaining)
    assert model.scaler.n_rows == last_train_size
    cols = ["id_lectura", "anomaly_score"]
    assert_same_rows(
        result_df.filter("flagged_round = 1").select(cols),
        trained[1].filter("anomalia = 1").select(cols),
    )


def test_approximate_offset_has_bounded_rank_error_and_exact_counts(features, trained):
    model, scored_df = trained
    scores = sorted(row[0] for row in features.select(model.raw_score()).collect())
    actual = evaluation.approximate_offset(features, model).first()
    assert (
        scores[math.floor(0.0049 * len(scores)) - 1]
        <= actual.score_offset
        <= scores[math.ceil(0.0051 * len(scores))]
    )
    assert (actual.n_scored, actual.n_flagged) == (
        scored_df.count(),
        sum(x < actual.score_offset for x in scores),
    )


def test_thresholds_are_empty_for_empty_history(features, trained):
    for threshold_fn in (
        evaluation.recalibrate,
        evaluation.approximate_offset,
        evaluation.offsets_by_module,
    ):
        assert threshold_fn(features.limit(0), trained[0]).count() == 0


def test_saved_models_reproduce_weekly_backtest(spark, features, tmp_path):
    family, backtest_df = evaluation.backtest_weekly(features)
    store = ModelStore(str(tmp_path))
    store.save_family(family)
    weeks = backtest_df.orderBy("week_start").collect()
    # The readings start on a Sunday, so the first calendar week is too short to train on.
    assert [week.week_start for week in weeks] == [date(2025, 3, 17), date(2025, 3, 24)]

    for model_id, week in enumerate(weeks, 1):
        model = store.load(spark, model_id)
        week_offset_sql = f"floor(datediff(date(hora), date'{week.week_start}') / 7)"
        counts_df = model.score(features).selectExpr(
            *(
                f"count_if({week_offset_sql} = {offset} AND anomalia >= {flag})"
                for flag in (0, 1)
                for offset in (-1, 0)
            )
        )
        assert tuple(counts_df.first()) == (
            week.n_train,
            week.n_scored,
            week.n_train_flagged,
            week.n_flagged,
        )
        assert (week.score_offset, week.n_train_flagged) == (
            model.score_offset,
            expected_anomaly_count(week.n_train),
        )


@pytest.fixture(scope="module")
def module_features(spark):
    """Per-module features where module 1 has most rows, module 8 has one and module 9 has none."""
    readings = [
        row._replace(modulo=1 if row.id_lectura % 4 else 2)
        for row in make_valid_readings(600)
    ]
    readings += [Reading(701, 8), Reading(702, 8), Reading(703, 9)]
    return materialize(history_features(table(spark, readings), per_module=True))


def test_model_family_matches_training_each_module_separately(
    module_features, as_if_huge
):
    _, scored_df = train_family(module_features, ["modulo"])
    per_module_dfs = [
        train(module_features.filter(f"modulo = {module}"))[1] for module in (1, 2)
    ]
    expected = [
        (702, 0, 0.0),
        *(row for df in per_module_dfs for row in rows_of(select_predictions(df))),
    ]
    assert_same_rows(select_predictions(scored_df), expected)


def test_saved_models_reproduce_scores_and_return_null_for_unknown_modules(
    spark, module_features, tmp_path
):
    family, scored_df = train_family(module_features, ["modulo"], per_module=True)
    store = ModuleModelStore(str(tmp_path / "models"))
    store.save(family)
    loaded = store.load(spark)
    assert loaded.per_module

    unknown_module_df = (
        module_features.filter("modulo = 8")
        .replace(8, 9, "modulo")
        .replace(702, 703, "id_lectura")
    )
    rescored_df = loaded.score(module_features.union(unknown_module_df))
    assert_same_rows(
        select_predictions(rescored_df),
        [*rows_of(select_predictions(scored_df)), (703, None, None)],
    )

    saved = loaded.models.filter("modulo = 2").toArrow()
    fields = saved.drop_columns("nodes").to_pylist()[0]
    forest = Forest(trees.unpack_nodes(saved["nodes"][0]), fields["max_samples"])
    model = Model(
        Scaler(fields["mean"], fields["std"]),
        forest,
        fields["score_offset"],
        fields["contamination"],
    )
    rows = rows_of(
        scored_df.filter("modulo = 2").select(*FEATURES_SCHEMA, "anomaly_score")
    )
    assert [row[-1] for row in rows] == pytest.approx(
        brute_force.anomaly_scores(model, rows), abs=1e-12
    )
