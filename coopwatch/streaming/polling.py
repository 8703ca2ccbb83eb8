"""Polling monitor for readings that arrive in a table, such as a database table, rather than as new files."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coopwatch.operators.cleaning import standardize_readings
from coopwatch.operators.cycles import CYCLES_PER_PASS, IDS_PER_CYCLE, Cycles
from coopwatch.operators.forest import Model
from coopwatch.operators.live_features import get_context_ids
from coopwatch.runtime import cached, materialize, run_concurrently, temporary_results
from coopwatch.schema import SCORED_READINGS_SCHEMA
from coopwatch.sources import files
from coopwatch.sources.log_tables import AlertLog, log_alerts
from coopwatch.sources.tables import Table
from coopwatch.streaming.feed import DEFAULT_INTERVAL, BatchPartitionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _PollingState:
    """Polling checkpoint: ids up to ``cursor`` are processed; ids from ``context_from`` are still needed as context.

    ``through`` is the last id of the backlog in progress. It is saved before processing starts so that
    an interrupted run is retried with the same cycle boundaries.
    """

    cursor: int
    context_from: int | None = None
    through: int | None = None
    cycles_done: int = 0


@temporary_results()
def work_off_backlog(
    spark: SparkSession,
    readings: Table,
    model: Model,
    alerts: Table | AlertLog,
    state_dir: str,
    metrics: BatchPartitionedTable | None = None,
    ids_per_cycle: int = IDS_PER_CYCLE,
    cycles_per_pass: int = CYCLES_PER_PASS,
) -> int:
    """Score all readings after the cursor, append their alerts, and return the number of alerts appended.

    The cursor starts at the last alerted id, or 0. It is then persisted in ``state_dir`` and advances past all
    readings, valid or not, every ``cycles_per_pass`` cycles. ``metrics`` receives one row per cycle.
    """
    if model.per_module:
        raise ValueError(
            "Polling derives features over all modules together; this model expects them per module"
        )
    alert_log = alerts if isinstance(alerts, AlertLog) else AlertLog(alerts)
    state_path = f"{state_dir}/progress.json"
    saved_state = files.read_json(spark, state_path)
    state = (
        _PollingState(**saved_state)
        if saved_state
        else _PollingState(alert_log.ends(spark)[1] or 0)
    )
    readings_df = (
        readings.read(spark)
        if state.context_from is None
        else readings.from_id(spark, state.context_from)
    )
    readings_df = standardize_readings(readings.hold_still(readings_df))
    max_id = (
        readings_df.filter(f"id_lectura > {state.cursor}")
        .agg(F.max("id_lectura"))
        .first()[0]
    )

    def save_state(new_state: _PollingState) -> _PollingState:
        files.write_json(spark, state_path, asdict(new_state))
        return new_state

    n_alerts = 0
    while max_id is not None and state.cursor < max_id:
        if state.through is None:
            state = save_state(replace(state, through=max_id))
        backlog_df = readings_df.filter(f"id_lectura <= {state.through}")
        for cycles in Cycles.after(
            backlog_df, state.cursor, ids_per_cycle, state.cycles_done, cycles_per_pass
        ):
            n_appended, context_from = _run_pass(
                cycles, f"after_{state.cursor}", model, alert_log, metrics
            )
            state = save_state(
                _PollingState(
                    cycles.last_id, context_from, state.through, cycles.last_cycle
                )
            )
            n_alerts += n_appended
        state = save_state(replace(state, cursor=state.through, through=None))
    return n_alerts


def _run_pass(
    cycles: Cycles,
    batch_name: str,
    model: Model,
    alert_log: AlertLog,
    metrics: BatchPartitionedTable | None,
) -> tuple[int, int]:
    """Score the cycles of one pass; return the number of alerts appended and the first id of the next context."""
    with cached(
        model.score(cycles.features()).select("cycle_no", *SCORED_READINGS_SCHEMA)
    ) as scored_df:
        n_alerts, next_context_ids, metrics_df = run_concurrently(
            scored_df.sparkSession,
            lambda: log_alerts(scored_df, alert_log),
            lambda: get_context_ids(cycles.blocks),
            lambda: materialize(cycles.metrics(scored_df)),
        )
    if metrics is not None:
        metrics.put(batch_name, metrics_df)
    totals = metrics_df.selectExpr(
        "sum(n_read)", "sum(n_scored)", "sum(n_flagged)"
    ).first()
    logger.info(
        "Through cycle %d: %d read, %d scored, %d flagged", cycles.last_cycle, *totals
    )
    return n_alerts, next_context_ids[0]


def start_polling(
    spark: SparkSession,
    readings: Table,
    model: Model,
    alerts: Table,
    state_dir: str,
    metrics: BatchPartitionedTable | None = None,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run :func:`work_off_backlog` every ``interval``.

    Spark has no streaming source for such a table, so a rate source triggers each poll.
    """
    alert_log = AlertLog(alerts)
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_df.writeStream.foreachBatch(
        lambda _batch_df, _batch_id: work_off_backlog(
            spark, readings, model, alert_log, state_dir, metrics
        )
    )
    return (
        writer.trigger(processingTime=interval)
        .option("checkpointLocation", f"{state_dir}/clock")
        .start()
    )
