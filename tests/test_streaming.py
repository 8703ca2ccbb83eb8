import os
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coopwatch.operators.forest import ForestSettings
from coopwatch.plans.training import train_on_readings, train_per_module
from coopwatch.runtime import get_shared_dir
from coopwatch.schema import ALERT_LOG_SCHEMA, FEATURES_SCHEMA
from coopwatch.sources.log_tables import log_alerts
from coopwatch.sources.models import ModelStore, ModuleModelStore
from coopwatch.sources.tables import DatePartitionedTable, FolderTable
from coopwatch.streaming import monitor, polling, summaries
from coopwatch.streaming.features import start_feature_stream
from coopwatch.streaming.feed import BatchPartitionedTable, FileFeed
from coopwatch.streaming.retraining import start_retraining_monitor
from tests import brute_force
from tests.samples import START, Reading, make_arrow_table, make_dirty_readings, table
from tests.support import assert_same_rows, list_parquet_files, rows_of

READINGS = make_dirty_readings(240)
LIVE = brute_force.live_features(READINGS)
SETTINGS = ForestSettings(n_trees=20, contamination=0.1)


def between(start: int, stop: int) -> list[Reading]:
    """Return the readings whose IDs are in the ``[start:stop]`` slice of the sorted distinct IDs."""
    ids = sorted({row.id_lectura for row in READINGS})[start:stop]
    return [row for row in READINGS if row.id_lectura in ids]


def write_feed_files(feed: FileFeed, *batches: list[Reading]) -> None:
    """Write one Parquet file per batch to the source directory, with increasing modification times."""
    for rows in batches:
        file_index = len(os.listdir(feed.source_dir))
        temp_path = Path(feed.source_dir, f".{file_index}")
        pq.write_table(make_arrow_table(rows), temp_path)
        os.utime(temp_path, (1e9 + file_index, 1e9 + file_index))
        temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))


def expected_alerts(model, feature_rows: list[tuple]) -> list[tuple]:
    scores = brute_force.anomaly_scores(model, feature_rows)
    return [
        (row[0], str(row[1]), float(np.float32(score)))
        for row, score in zip(feature_rows, scores)
        if score < 0
    ]


def read_alert_log(spark, alerts):
    return alerts.read_as(spark, ALERT_LOG_SCHEMA).select(
        "id_lectura", "modulo", "anomaly_score"
    )


def write_some_alerts_then_fail(scored_df, *args):
    log_alerts(scored_df.filter("modulo = 3"), *args)
    raise ConnectionError


@pytest.fixture
def feed(tmp_path) -> FileFeed:
    (tmp_path / "landing").mkdir()
    return FileFeed(
        str(tmp_path / "landing"),
        str(tmp_path / "state"),
        interval=None,
        max_files_per_batch=1,
    )


@pytest.fixture
def target(tmp_path) -> FolderTable:
    return FolderTable(str(tmp_path / "target"))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> ModelStore:
    """Return a model store containing two models trained with different seeds."""
    store = ModelStore(str(tmp_path_factory.mktemp("models")))
    for seed in (1, 2):
        train_on_readings(table(spark, READINGS), store, replace(SETTINGS, seed=seed))
    return store


@pytest.fixture
def run_with_a_replay(feed, monkeypatch):
    """Run a streaming query over three micro-batches; the second fails after writing and is replayed."""

    def run(start_query, sink_cls: type, method_name: str) -> None:
        original_write = getattr(sink_cls, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise ConnectionError

        write_feed_files(feed, between(0, 100))
        start_query().awaitTermination()
        write_feed_files(feed, between(100, 130), between(130, 240))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(sink_cls, method_name, write_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_feature_stream_is_idempotent_across_restarts_and_replay(
    spark, feed, tmp_path, run_with_a_replay
):
    features = BatchPartitionedTable(str(tmp_path / "features"))
    run_with_a_replay(
        lambda: start_feature_stream(spark, feed, features),
        BatchPartitionedTable,
        "put",
    )
    assert_same_rows(features.read_as(spark, FEATURES_SCHEMA), LIVE)


@pytest.mark.parametrize("per_module", [False, True])
def test_state_persists_across_empty_or_invalid_batches_and_idle_modules(
    spark, feed, tmp_path, per_module
):
    invalid_rows = [row._replace(modulo=1, co=None) for row in between(100, 148)]
    write_feed_files(feed, between(0, 100), [], invalid_rows, between(148, 240))
    features = BatchPartitionedTable(str(tmp_path / "features"))
    start_feature_stream(spark, feed, features, per_module).awaitTermination()
    readings = between(0, 100) + invalid_rows + between(148, 240)
    reference_fn = brute_force.live_features
    expected = (
        brute_force.per_module(reference_fn, readings)
        if per_module
        else reference_fn(readings)
    )
    assert_same_rows(features.read_as(spark, FEATURES_SCHEMA), expected)


def test_initial_state_is_bootstrapped_from_history(
    spark, feed, store, target, tmp_path
):
    write_feed_files(feed, between(200, 240))
    scores = BatchPartitionedTable(str(tmp_path / "scores"))
    history_df = table(spark, between(0, 200))
    monitor.start_monitor(
        spark, feed, store, target, history=history_df, scores=scores
    ).awaitTermination()
    new_rows = [row for row in LIVE if row[0] >= between(200, 201)[0].id_lectura]
    scored_rows = zip(new_rows, brute_force.anomaly_scores(store.load(spark), new_rows))
    expected = [(*row, int(score < 0), score, 2) for row, score in scored_rows]
    assert_same_rows(scores.read_as(spark, monitor.LIVE_SCORES_SCHEMA), expected)


def test_module_monitor_uses_per_module_model_when_available(
    spark, feed, target, tmp_path
):
    history = [row for row in between(0, 160) if row.modulo in (1, 2)]
    models = ModuleModelStore(str(tmp_path / "models"))
    scores = BatchPartitionedTable(str(tmp_path / "scores"))
    train_per_module(table(spark, history), models, SETTINGS)
    for batch in (between(160, 200), between(200, 240)):
        write_feed_files(feed, batch)
        query = monitor.start_module_monitor(
            spark, feed, models, target, history=table(spark, history), scores=scores
        )
        query.awaitTermination()

    feature_rows = brute_force.per_module(
        brute_force.live_features, history + between(160, 240)
    )
    new_df = table(
        spark,
        [row for row in feature_rows if row[0] >= between(160, 161)[0].id_lectura],
        FEATURES_SCHEMA,
    )
    scored_df = scores.read_as(spark, monitor.LIVE_SCORES_SCHEMA).drop("model_id")
    assert_same_rows(scored_df, models.load(spark).score(new_df))
    assert {row.modulo for row in scored_df.filter("anomalia IS NULL").collect()} - {
        9
    } == {3}
    assert (
        read_alert_log(spark, target).count()
        == scored_df.filter("anomalia = 1").count()
        > 0
    )


def test_monitor_hot_swaps_retrained_models(spark, feed, target, tmp_path):
    feed = replace(feed, interval="100 milliseconds")
    models = ModelStore(str(tmp_path / "models"))
    scores = BatchPartitionedTable(str(tmp_path / "scores"))
    history_df = table(spark, between(0, 100))
    job = start_retraining_monitor(
        spark, feed, history_df, models, target, scores=scores, settings=SETTINGS
    )
    try:
        for batch in (between(100, 220), between(220, 240)):
            write_feed_files(feed, batch)
            job.catch_up()
    finally:
        job.stop()

    assert models.latest_ids(spark, 9) == [2, 1]
    assert models.load(spark).scaler.n_rows == len(
        brute_force.history_features(between(0, 220))
    )
    scored_rows = rows_of(scores.read_as(spark, monitor.LIVE_SCORES_SCHEMA))
    assert_same_rows(
        [row[:-3] for row in scored_rows],
        [row for row in LIVE if row[0] >= between(100, 101)[0].id_lectura],
    )
    assert {
        row[-1] for row in scored_rows if row[0] >= between(220, 221)[0].id_lectura
    } == {2}
    for model_id in (1, 2):
        rows = [row for row in scored_rows if row[-1] == model_id]
        expected = brute_force.anomaly_scores(models.load(spark, model_id), rows)
        assert [row[-2] for row in rows] == pytest.approx(expected)


def test_streaming_anomaly_counts(spark, feed, store, target, run_with_a_replay):
    model = store.load(spark)
    run_with_a_replay(
        lambda: summaries.start_anomaly_counts(spark, feed, model, target),
        FolderTable,
        "overwrite",
    )
    keyed_scores = [
        ((row[1], row[2].hour), score)
        for row, score in zip(LIVE, brute_force.anomaly_scores(model, LIVE))
    ]
    row_counts = Counter(key for key, _ in keyed_scores)
    anomaly_counts = Counter(key for key, score in keyed_scores if score < 0)
    assert_same_rows(
        target.read(spark),
        [(*key, count, anomaly_counts[key]) for key, count in row_counts.items()],
    )


def test_streaming_top_anomalies(spark, feed, store, target, run_with_a_replay):
    model = store.load(spark)
    run_with_a_replay(
        lambda: summaries.start_top_anomalies(spark, feed, model, target, 9),
        FolderTable,
        "overwrite",
    )
    scores = brute_force.anomaly_scores(model, LIVE)
    ranked = sorted((score, row[0], row[2], row[1]) for row, score in zip(LIVE, scores))
    expected = [
        (rank, reading_id, module, ts, score)
        for rank, (score, reading_id, ts, module) in enumerate(ranked[:9], 1)
    ]
    assert_same_rows(target.read(spark), expected)


def test_streaming_scaler_drift(spark, feed, store, target, run_with_a_replay):
    scaler = store.load_scaler(spark)
    run_with_a_replay(
        lambda: summaries.start_scaler_drift(spark, feed, scaler, target),
        FolderTable,
        "overwrite",
    )
    values = np.array([row[3:] for row in LIVE])
    mean = values.mean(axis=0)
    std = values.std(axis=0)
    stats = np.column_stack(
        [mean, std, (mean - scaler.mean) / scaler.std, std / scaler.std]
    )
    assert_same_rows(
        target.read(spark),
        [(index, len(LIVE), *row) for index, row in enumerate(stats.tolist())],
    )


def test_streaming_module_health(spark, feed, target, run_with_a_replay):
    run_with_a_replay(
        lambda: summaries.start_module_health(spark, feed, target),
        DatePartitionedTable,
        "_apply",
    )
    expected = []
    for key in {(row.modulo, row.hora.date()) for row in READINGS}:
        rows = [row for row in READINGS if (row.modulo, row.hora.date()) == key]
        valid_times = [row.hora for row in rows if brute_force.is_valid(row)]
        expected.append(
            (
                *key,
                len(rows),
                len(valid_times),
                max(row.hora for row in rows),
                max(valid_times, default=None),
            )
        )
    assert_same_rows(target.read_as(spark, summaries.MODULE_HEALTH_SCHEMA), expected)


def test_batch_rewrites_only_affected_partitions_and_cleans_up_checkpoints(
    spark, feed, target
):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    next_day = START + timedelta(days=1)
    initial_checkpoints = set(shared_dir.glob("rdd-*"))
    write_feed_files(feed, [Reading(1), Reading(2, hora=None)])
    summaries.start_module_health(spark, feed, target).awaitTermination()
    first_day_files = list_parquet_files(Path(target.path, f"dia={START.date()}"))
    write_feed_files(feed, [Reading(3, hora=next_day), Reading(4, hora=None)], [])
    summaries.start_module_health(spark, feed, target).awaitTermination()
    counts_df = target.read_as(spark, summaries.MODULE_HEALTH_SCHEMA).select(
        "dia", "n_read"
    )
    assert_same_rows(counts_df, [(START.date(), 1), (next_day.date(), 1), (None, 2)])
    assert first_day_files and first_day_files <= list_parquet_files(Path(target.path))
    assert set(shared_dir.glob("rdd-*")) <= initial_checkpoints


def test_cycle_numbers_are_sequential_across_passes_and_runs(
    spark, store, target, tmp_path
):
    model = store.load(spark)
    alerts = FolderTable(f"{tmp_path}/alerts")
    metrics = BatchPartitionedTable(f"{tmp_path}/metrics")
    for batch in (between(4, 74), between(74, 80)):
        target.append(table(spark, batch))
        polling.work_off_backlog(
            spark,
            target,
            model,
            alerts,
            f"{tmp_path}/state",
            metrics,
            30,
            cycles_per_pass=2,
        )
    sizes = [
        len(between(start, stop))
        for start, stop in [(4, 34), (34, 64), (64, 74), (74, 80)]
    ]
    assert_same_rows(
        metrics.read_as(spark, {"cycle_no": "bigint", "n_read": "bigint"}),
        list(enumerate(sizes, 1)),
    )
