"""Model evaluation: threshold calibration, anomaly rates, model agreement and retraining strategies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coopwatch.functions.values import day_of, percentage
from coopwatch.operators.forest import (
    ForestSettings,
    Model,
    fit_forests,
    raw_score,
    train,
)
from coopwatch.operators.joins import Lookup
from coopwatch.operators.model_family import ModelFamily, train_family
from coopwatch.operators.quantiles import approximate_quantiles, exact_quantiles
from coopwatch.operators.scaling import fit_scaler
from coopwatch.runtime import materialize
from coopwatch.schema import FEATURES, READING_HASH, READING_KEYS


def recalibrate(
    features: DataFrame, model: Model, per_mille: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Compute the exact score offset for each target anomaly rate and count the rows strictly below it."""
    scores_df = materialize(features.select(model.raw_score().alias("raw")))
    offsets = Lookup.of(
        exact_quantiles(
            scores_df, [], "raw", {f"at_{rate}": rate / 1000 for rate in per_mille}
        ),
        [],
    )
    stats = ", ".join(
        f"""named_struct('per_mille', {rate}, 'n_scored', count(*), 'score_offset', max(at_{rate}),
                         'n_flagged', count_if(raw < at_{rate}))"""
        for rate in per_mille
    )
    return (
        offsets.join(scores_df)
        .selectExpr(f"array({stats}) AS shares")
        .select(F.inline("shares"))
        .filter("n_scored > 0")
    )


def approximate_offset(
    features: DataFrame,
    model: Model,
    contamination: float = 0.005,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate the offset for ``contamination`` with a quantile sketch and count exactly how many rows it flags."""
    scores_df = materialize(features.select(model.raw_score().alias("raw")))
    offset = Lookup.of(
        scores_df.agg(
            *approximate_quantiles("raw", {"cut": contamination}, rank_error)
        ),
        [],
    )
    counts_df = offset.join(scores_df).selectExpr(
        "count(*) AS n_scored",
        "max(cut) AS score_offset",
        "count_if(raw < cut) AS n_flagged",
    )
    return counts_df.filter("n_scored > 0").select(
        F.lit(model.model_id).cast("bigint").alias("model_id"), "*"
    )


def offsets_by_module(
    features: DataFrame, model: Model, contamination: float = 0.005
) -> DataFrame:
    """Compute per-module offsets for a shared forest and compare flagged counts against the shared offset."""
    scores_df = materialize(features.select("modulo", model.raw_score().alias("raw")))
    offsets = Lookup.of(
        exact_quantiles(scores_df, ["modulo"], "raw", {"own": contamination}),
        ["modulo"],
    )
    return (
        offsets.join(scores_df)
        .groupBy("modulo")
        .agg(
            F.count("*").alias("n_scored"),
            F.max("own").alias("module_offset"),
            F.expr("count_if(raw < own) AS n_flagged_own"),
            F.count_if(F.col("raw") < model.score_offset).alias("n_flagged_shared"),
        )
    )


def compare_by_module(
    features: DataFrame, deployed_model: Model, previous_model: Model
) -> DataFrame:
    """Count the rows flagged by both models or only one, per module, with the mean absolute score change."""
    scores_df = features.select(
        "modulo",
        (deployed_model.raw_score() - deployed_model.score_offset).alias("deployed"),
        (previous_model.raw_score() - previous_model.score_offset).alias("previous"),
    )
    return scores_df.groupBy("modulo").agg(
        F.expr("count(*) AS n_scored"),
        F.expr("count_if(deployed < 0 AND previous < 0) AS n_both"),
        F.expr("count_if(deployed < 0 AND previous >= 0) AS n_deployed_only"),
        F.expr("count_if(deployed >= 0 AND previous < 0) AS n_previous_only"),
        F.expr("avg(abs(deployed - previous)) AS mean_abs_change"),
    )


def daily_rate(scored_df: DataFrame) -> DataFrame:
    """Return the scored and flagged counts, anomaly rate and lowest score per module and day."""
    return scored_df.groupBy("modulo", day_of("hora")).agg(
        F.count("*").alias("n_scored"),
        F.sum("anomalia").alias("cantidad"),
        percentage(F.sum("anomalia"), F.count("*")).alias("porcentaje"),
        F.min("anomaly_score").alias("lowest_score"),
    )


def compare_live_with_batch(live_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the ids flagged by live or batch scoring, with the lowest score from each."""
    combined_df = batch_df.selectExpr(
        "id_lectura", "anomaly_score AS batch_score"
    ).unionByName(
        live_df.selectExpr("id_lectura", "anomaly_score AS live_score"),
        allowMissingColumns=True,
    )
    flagged_by = """CASE WHEN batch_score < 0 AND live_score < 0 THEN 'both'
                         WHEN batch_score < 0 THEN 'batch' ELSE 'live' END"""
    return (
        combined_df.groupBy("id_lectura")
        .agg(
            F.min("batch_score").alias("batch_score"),
            F.min("live_score").alias("live_score"),
        )
        .filter("batch_score < 0 OR live_score < 0")
        .withColumn("flagged_by", F.expr(flagged_by))
    )


def vote_across_seeds(
    features: DataFrame, settings: ForestSettings = ForestSettings(), n_seeds: int = 5
) -> DataFrame:
    """Train one forest per seed and return each reading's anomaly votes and min, mean and max score.

    Seeds are consecutive, starting at ``settings.seed``. All forests share each pass over the data.
    """
    seeds = range(settings.seed, settings.seed + n_seeds)
    scaler = fit_scaler(features)
    zscores = scaler.transform(features)
    forests = fit_forests(zscores, scaler.n_rows, READING_HASH, settings, seeds)
    raw_scores = F.array(
        *(
            raw_score(forest.mean_path(FEATURES), forest.max_samples)
            for forest in forests
        )
    )
    scored_df = materialize(zscores.select(*READING_KEYS, raw_scores.alias("raw")))

    forest_scores_df = scored_df.select(F.posexplode("raw").alias("forest", "raw"))
    offsets = dict(
        exact_quantiles(
            forest_scores_df, ["forest"], "raw", {"offset": settings.contamination}
        ).collect()
    )
    scores = [f"(raw[{i}] - double('{offsets[i]}'))" for i in range(n_seeds)]
    min_score, max_score = (
        f"{func}(array({', '.join(scores)}))" for func in ("array_min", "array_max")
    )
    return scored_df.selectExpr(
        *READING_KEYS,
        f"{' + '.join(f'int({score} < 0)' for score in scores)} AS votes",
        f"{min_score} AS min_score",
        f"least(greatest(({' + '.join(scores)}) / {n_seeds}, {min_score}), {max_score}) AS mean_score",
        f"{max_score} AS max_score",
    )


def detect_anomalies_iteratively(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    n_iterations: int = 3,
) -> tuple[Model, DataFrame]:
    """Retrain repeatedly, excluding previously flagged rows because they may mask other anomalies.

    Returns the final model and every row with its ``flagged_round`` (the one-based iteration that
    flagged it, or null) and its ``anomaly_score`` from the last iteration that included it.
    """
    remaining_df, results = features, []
    for iteration in range(1, n_iterations + 1):
        model, scored_df = train(remaining_df, settings)
        scored_df = scored_df.withColumn(
            "flagged_round", F.expr(f"if(anomalia = 1, {iteration}, NULL)")
        )
        results.append(
            scored_df if iteration == n_iterations else scored_df.filter("anomalia = 1")
        )
        remaining_df = scored_df.filter("anomalia = 0").select(*features.columns)
    return model, reduce(DataFrame.unionByName, results).select(
        *READING_KEYS, "flagged_round", "anomaly_score"
    )


def backtest_weekly(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> tuple[ModelFamily, DataFrame]:
    """Train a model on each calendar week with at least ``max_samples`` rows and score the following week.

    Returns the models, keyed by training ``week``, and one row of metrics per scored week.
    """
    weekly_df = features.withColumn("week", F.expr("trunc(CAST(hora AS date), 'week')"))
    eligible_weeks_df = (
        weekly_df.groupBy("week")
        .count()
        .filter(F.col("count") >= settings.max_samples)
        .select("week")
    )
    train_df = Lookup.of(eligible_weeks_df, ["week"]).join(weekly_df, "left_semi")
    family, scored_train_df = train_family(train_df, ["week"], settings, keep=["week"])
    test_df = weekly_df.withColumn("week", F.date_sub("week", 7))
    scored_test_df = family.score_materialized(test_df, ["week"]).filter(
        "anomalia IS NOT NULL"
    )

    train_counts = scored_train_df.groupBy("week").agg(
        F.sum("anomalia").alias("n_train_flagged")
    )
    test_counts = scored_test_df.groupBy("week").agg(
        F.count("*").alias("n_scored"), F.sum("anomalia").alias("n_flagged")
    )
    metrics = test_counts.join(train_counts, "week").join(
        family.models.select("week", "n_rows", "score_offset"), "week"
    )
    metrics = metrics.withColumns(
        {"week_start": F.date_add("week", 7), "n_train": F.col("n_rows")}
    )
    return family, metrics.select(
        "week_start",
        "n_train",
        "n_scored",
        "score_offset",
        "n_train_flagged",
        "n_flagged",
    )
