"""Small summary tables updated incrementally from the readings stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coopwatch.functions.values import day_of, steady_mean
from coopwatch.operators.cleaning import is_valid
from coopwatch.operators.forest import Model
from coopwatch.operators.ordering import rank_top_n
from coopwatch.operators.reports import filter_anomalies
from coopwatch.operators.scaling import Scaler
from coopwatch.runtime import materialize
from coopwatch.schema import FEATURES, READING_KEYS
from coopwatch.sources.tables import DatePartitionedTable, FolderTable
from coopwatch.streaming.features import FeatureBatch, foreach_feature_batch
from coopwatch.streaming.feed import StateTable, FileFeed

ANOMALY_COUNTS_SCHEMA = {
    "modulo": "bigint",
    "hora_dia": "int",
    "n_scored": "bigint",
    "cantidad": "bigint",
}
TOP_ANOMALIES_SCHEMA = {
    "anomaly_rank": "int",
    "id_lectura": "bigint",
    "modulo": "bigint",
    "hora": "timestamp_ntz",
    "anomaly_score": "double",
}
SCALER_DRIFT_SCHEMA = {
    "feature_no": "int",
    "n_rows": "bigint",
    **dict.fromkeys(("mean", "std", "mean_shift", "std_ratio"), "double"),
}
MODULE_HEALTH_SCHEMA = {
    "modulo": "bigint",
    "dia": "date",
    "n_read": "bigint",
    "n_valid": "bigint",
    "last_hora": "timestamp_ntz",
    "last_valid_hora": "timestamp_ntz",
}

Transform = Callable[[DataFrame], DataFrame]


def start_anomaly_counts(
    spark: SparkSession, feed: FileFeed, model: Model, target: FolderTable
) -> StreamingQuery:
    """Maintain running counts of scored and anomalous readings per module and hour of day."""

    def to_counts(features: DataFrame) -> DataFrame:
        return model.score(features).selectExpr(
            "modulo", "hora_dia", "1L AS n_scored", "bigint(anomalia) AS cantidad"
        )

    def sum_counts(counts: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("n_scored", "cantidad"))
        return counts.groupBy("modulo", "hora_dia").agg(*sum_exprs)

    return _start_summary_stream(
        spark, feed, target, model.per_module, to_counts, sum_counts
    )


def start_top_anomalies(
    spark: SparkSession,
    feed: FileFeed,
    model: Model,
    target: FolderTable,
    limit: int = 50,
) -> StreamingQuery:
    """Maintain a ranking of the ``limit`` anomalies with the lowest scores."""
    sort_cols = ["anomaly_score", "id_lectura", "hora", "modulo"]
    return _start_summary_stream(
        spark,
        feed,
        target,
        model.per_module,
        summarize=lambda features: filter_anomalies(model.score(features)).select(
            *READING_KEYS, "anomaly_score"
        ),
        combine=lambda df: df.orderBy(*sort_cols).limit(limit),
        present=lambda df: rank_top_n(df, sort_cols, limit, "anomaly_rank"),
    )


def start_scaler_drift(
    spark: SparkSession,
    feed: FileFeed,
    scaler: Scaler,
    target: FolderTable,
    per_module: bool = False,
) -> StreamingQuery:
    """Track each feature's running mean and standard deviation, and their drift from a fixed baseline scaler."""

    def compute_moments(features: DataFrame) -> DataFrame:
        values = features.select(
            F.posexplode(F.array(*FEATURES)).alias("feature_no", "value")
        )
        return values.groupBy("feature_no").agg(
            F.count("*").alias("n_rows"),
            steady_mean("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )

    def merge_moments(partial_moments: DataFrame) -> DataFrame:
        # Chan-Golub-LeVeque pairwise update (at most two rows per feature); avoids sum-of-squares cancellation.
        between_var = "pow(max(mean) - min(mean), 2) * (min(n_rows) / sum(n_rows)) * (max(n_rows) / sum(n_rows))"
        return partial_moments.groupBy("feature_no").agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr(
                "least(greatest(sum(n_rows * mean) / sum(n_rows), min(mean)), max(mean)) AS mean"
            ),
            F.expr(f"sum(n_rows * variance) / sum(n_rows) + {between_var} AS variance"),
        )

    def compute_drift(moments: DataFrame) -> DataFrame:
        base_mean, base_std = (
            F.get(F.lit(list(stats)), "feature_no")
            for stats in (scaler.mean, scaler.std)
        )
        std = F.sqrt("variance")
        drift_cols = {
            "std": std,
            "mean_shift": (F.col("mean") - base_mean) / base_std,
            "std_ratio": std / base_std,
        }
        return moments.withColumns(drift_cols).select(*SCALER_DRIFT_SCHEMA)

    return _start_summary_stream(
        spark, feed, target, per_module, compute_moments, merge_moments, compute_drift
    )


def start_module_health(
    spark: SparkSession, feed: FileFeed, target: FolderTable
) -> StreamingQuery:
    """Maintain counts of received and valid readings per module and day, regardless of arrival order.

    Arbitrarily late readings must count toward their event date, so the target table itself holds the
    state. It is partitioned by date, and each batch overwrites only the affected partitions. The ``batch``
    column records the batch that last wrote each row, which makes replays idempotent.
    """
    health_table = DatePartitionedTable(target.path, time="last_hora")
    feed_id = feed.identity(spark)

    def merge_batch(readings: DataFrame, batch_id: int) -> None:
        batch_key = f"{feed_id}_{batch_id}"
        health_table.recover(spark)
        daily_stats = readings.groupBy("modulo", day_of("hora")).agg(
            F.count("*").alias("n_read"),
            F.count_if(is_valid()).alias("n_valid"),
            F.max("hora").alias("last_hora"),
            F.max(F.when(is_valid(), F.col("hora"))).alias("last_valid_hora"),
        )
        updates = materialize(daily_stats)
        days = [row.dia for row in updates.select("dia").distinct().collect()]
        existing_df = health_table.read_days(
            readings.sparkSession, {**MODULE_HEALTH_SCHEMA, "batch": "string"}, days
        )
        if days and existing_df.filter(F.col("batch") == batch_key).isEmpty():
            sum_exprs = [
                F.sum(column).alias(column) for column in ("n_read", "n_valid")
            ]
            max_exprs = [
                F.max(column).alias(column)
                for column in ("last_hora", "last_valid_hora")
            ]
            merged_df = (
                updates.union(existing_df.drop("batch"))
                .groupBy("modulo", "dia")
                .agg(*sum_exprs, *max_exprs)
            )
            health_table.rewrite_days(
                merged_df.withColumn("batch", F.lit(batch_key)), days
            )

    return feed.start(feed.readings(spark), merge_batch)


def _start_summary_stream(
    spark: SparkSession,
    feed: FileFeed,
    target: FolderTable,
    per_module: bool,
    summarize: Transform,
    combine: Transform,
    present: Transform = lambda summary: summary,
) -> StreamingQuery:
    """Merge each batch's summary into the state with ``combine``, then overwrite ``target`` with ``present(state)``."""

    def update_summary(batch: FeatureBatch) -> None:
        summary_df = summarize(batch.features)
        state = StateTable(f"{feed.state_dir}/summary", dict(summary_df.dtypes))
        previous_df = state.before(spark, batch.batch_id)
        state.save(
            batch.batch_id,
            combine(
                summary_df
                if previous_df is None
                else summary_df.unionByName(previous_df)
            ),
        )
        target.overwrite(present(state.after(spark, batch.batch_id)))

    return foreach_feature_batch(spark, feed, update_summary, per_module)
