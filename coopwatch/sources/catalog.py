"""Catalog of the named tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from coopwatch.schema import TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )
