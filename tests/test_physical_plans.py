"""Check physical plan properties that only matter at scale, since an inefficient plan still returns correct results."""

import re
from types import SimpleNamespace

import pytest

from coopwatch.queries import features, quality, reports, scoring
from coopwatch.runtime import ROWS_PER_TASK, get_shared_dir


@pytest.fixture
def plan_of(spark, data_dir, configure, capsys):
    configure({ROWS_PER_TASK: 300, "spark.sql.maxMetadataStringLength": 2_000})

    def explain(query) -> str:
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [features.series_features, features.module_features])
def test_features_use_single_shuffle_and_predicate_pushdown(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "SinglePartition" not in plan
    assert re.search(
        r"PushedFilters: \[.*LessThanOrEqual\(temperatura,45.0\).*GreaterThanOrEqual\(nh3,0.0\)",
        plan,
    )


def test_scoring_evaluates_arrow_udf_once_without_shuffle(plan_of):
    plan = plan_of(
        lambda spark, data_dir: scoring.forest_score(spark, data_dir).filter(
            "anomalia = 1"
        )
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.late_readings,
        reports.box_stats,
        reports.anomaly_episodes,
        scoring.contamination_thresholds,
    ],
)
def test_plan_avoids_cross_joins_and_buffering_whole_groups(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|percentile|collect_list", plan_of(query)
    )


def test_report_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<hora:string,anomalia:string>" in plan_of(
        reports.anomalies_by_hour
    )


def test_cluster_requires_shared_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_session)
