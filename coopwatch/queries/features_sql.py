"""Reference SQL for :mod:`coopwatch.queries.features`."""

from coopwatch.queries.common_sql import (
    BATCH_FEATURES,
    DEPLOYED_MODEL_ID,
    EXPORTED_READINGS,
    FEATURES,
    KEYS,
    STORED_READINGS,
    filter_complete_sql,
    derive_features_sql,
    distinct_valid_sql,
    format_columns,
    unpivot_features_sql,
    zscore_list_sql,
)

_SCALE = "if(stddev_pop(x) < 1e-9, 1, stddev_pop(x))"
_ZSCORE = "({c} - favg({c}) OVER ()) / if(stddev_pop({c}) OVER () < 1e-9, 1, stddev_pop({c}) OVER ()) AS {c}"

SERIES_FEATURES = BATCH_FEATURES

MODULE_FEATURES = filter_complete_sql(
    derive_features_sql(distinct_valid_sql(), "modulo")
)

REFRESHED_FEATURES = filter_complete_sql(
    derive_features_sql(
        distinct_valid_sql(f"{STORED_READINGS} UNION ALL {EXPORTED_READINGS}")
    )
)

PREPARED_ZSCORES = (
    f"SELECT {KEYS}, {format_columns(_ZSCORE, FEATURES)} FROM ({BATCH_FEATURES})"
)

FITTED_SCALER = f"""
    SELECT feature_no, feature, count(*) AS n_rows, favg(x) AS mean, {_SCALE} AS std
    FROM ({unpivot_features_sql(BATCH_FEATURES)}) GROUP BY ALL"""

MODULE_SCALERS = f"""
    SELECT modulo, feature_no, feature, count(*) AS n_rows, favg(x) AS mean, {_SCALE} AS std
    FROM ({unpivot_features_sql(MODULE_FEATURES, keep="modulo,")}) GROUP BY ALL"""

_CLIPPING_CTES = ", ".join(f"""kept_{step + 1} AS MATERIALIZED (
            SELECT feature, x FROM kept_{step}
            JOIN (SELECT feature, favg(x) AS mean, stddev_pop(x) AS std FROM kept_{step} GROUP BY ALL) USING (feature)
            WHERE abs(x - mean) <= 3 * std + 1e-9)""" for step in range(10))
_KEPT_COUNTS = " UNION ".join(
    f"SELECT feature, count(*) FROM kept_{step} GROUP BY ALL" for step in range(11)
)

CLIPPED_SCALER = f"""
    WITH kept_0 AS MATERIALIZED (SELECT feature, x FROM ({unpivot_features_sql(BATCH_FEATURES)})), {_CLIPPING_CTES}
    SELECT feature, n_rounds, count(*) AS n_kept, favg(x) AS mean, {_SCALE} AS std
    FROM kept_10
    JOIN (SELECT feature, (count(*) - 1)::INT AS n_rounds FROM ({_KEPT_COUNTS}) GROUP BY ALL) USING (feature)
    GROUP BY feature, n_rounds"""

DEPLOYED_ZSCORES = f"""
    SELECT {KEYS}, {format_columns("z[{i} + 1] AS {c}", FEATURES)}
    FROM (SELECT {KEYS}, {zscore_list_sql(DEPLOYED_MODEL_ID)} AS z FROM ({BATCH_FEATURES}))"""

FEATURE_DRIFT = f"""
    SELECT hora::DATE AS dia, feature, count(*) AS n_rows, avg(x) AS mean_z, stddev_pop(x) AS std_z,
           avg(abs(x)) AS mean_abs_z
    FROM ({unpivot_features_sql(DEPLOYED_ZSCORES, keep="hora,")}) GROUP BY ALL"""

ZSCORE_STATISTICS = f"""
    SELECT feature, count(*) AS n_rows, round(avg(x), 6) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM ({unpivot_features_sql(PREPARED_ZSCORES)}) GROUP BY feature"""
