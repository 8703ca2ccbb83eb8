"""Reports and chart tables on the archived results of an earlier flock."""

from pyspark.sql import DataFrame, SparkSession

from coopwatch.operators import charts, reports
from coopwatch.sources.catalog import read_table


def archived_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the results archive and parse its manually edited values into typed columns."""
    return reports.conform_results(read_table(spark, data_dir, "scored_archive"))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, normal and anomalous reading counts, and the anomaly percentage."""
    return reports.summarize_results(archived_results(spark, data_dir))


def sensor_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per sensor for normal and anomalous readings."""
    return reports.sensor_stats(archived_results(spark, data_dir))


def score_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact anomaly score statistics per class."""
    return reports.score_stats(archived_results(spark, data_dir))


def class_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the sensor and score quartiles per class with a quantile sketch, which saves a pass."""
    return reports.approximate_quartiles(archived_results(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most anomalous readings."""
    return reports.get_top_anomalies(archived_results(spark, data_dir))


def first_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest anomalies as a preview of what a model flags."""
    return reports.get_earliest_anomalies(archived_results(spark, data_dir))


def anomalies_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank modules by anomaly count."""
    return reports.rank_modules(
        reports.count_by_module(archived_results(spark, data_dir))
    )


def anomalies_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by hour of day."""
    return reports.count_by_hour(archived_results(spark, data_dir))


def feature_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute z-score across anomalies. Empty if the archives' row counts differ."""
    results = archived_results(spark, data_dir)
    zscores = read_table(spark, data_dir, "zscore_archive")
    deviation = reports.deviation_by_feature(results, zscores)
    return (
        deviation if reports.row_counts_match(results, zscores) else deviation.limit(0)
    )


def anomaly_top_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature with the largest absolute z-score for each anomaly."""
    return reports.find_dominant_feature(
        archived_results(spark, data_dir), read_table(spark, data_dir, "zscore_archive")
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each module's consecutive anomalies into episodes, with one row per incident."""
    return reports.find_anomaly_episodes(archived_results(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the normal and anomalous reading counts."""
    return charts.class_totals(archived_results(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of anomaly scores with 60 equal-width bins."""
    return charts.histogram(archived_results(spark, data_dir))


def top_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the 15 modules with the most anomalies."""
    return charts.busiest_modules(archived_results(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per sensor for normal and anomalous readings."""
    return charts.box_figures(charts.boxed_values(archived_results(spark, data_dir)))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the box plot whiskers, with their source row numbers."""
    return charts.outliers(charts.boxed_values(archived_results(spark, data_dir)))


def labelled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's time series, downsampled for plotting and labelled normal or anomalous."""
    return charts.thinned_series(archived_results(spark, data_dir))
