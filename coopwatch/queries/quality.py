"""Data quality queries on the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from coopwatch.operators import cleaning, diagnostics, features
from coopwatch.sources.catalog import read_table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, valid readings, numbered in time order."""
    return cleaning.clean_series(read_table(spark, data_dir, "readings"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings left after each stage: loaded, distinct, valid and with complete features."""
    return features.cleaning_funnel(_cleaning_counts(spark, data_dir))


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for each feature and the oxygen sensor, before incomplete rows are dropped."""
    return features.null_profile(_cleaning_counts(spark, data_dir))


def repeated_reading_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reading ids, distinguishing exact duplicates from conflicting versions."""
    return diagnostics.find_duplicate_ids(read_table(spark, data_dir, "readings"))


def sensor_faults_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected values per module and sensor to identify dead, stuck and faulty sensors."""
    return diagnostics.summarize_sensor_faults(read_table(spark, data_dir, "readings"))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and lateness of out-of-order readings per module."""
    return diagnostics.lateness_by_module(read_table(spark, data_dir, "readings"))


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements resent under a new id, which pass deduplication and are double-counted."""
    return diagnostics.find_resent_readings(read_table(spark, data_dir, "readings"))


def stuck_sensor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a module's sensor reported a constant value, to show when it got stuck."""
    return diagnostics.find_stuck_sensor_days(read_table(spark, data_dir, "readings"))


def module_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each module's reporting gaps of a day or more, during which no alert could be raised."""
    return diagnostics.find_reporting_gaps(read_table(spark, data_dir, "readings"))


def _cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    return features.cleaning_counts(readings, features.derive_features(readings))
