"""DataFrame and column helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coopwatch.runtime import new_scratch_path

ROW_STRUCT = "row"
DOCUMENT_KEY_COLUMNS = ["doc_key", "text_key"]
BLOCK_CHARACTERS = 256

_ROW_GROUP_BYTES = 16 << 20


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def document_keys() -> dict[str, Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``, which distinguish different texts even if ids are null or duplicated."""
    return {
        "doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "text_key": F.xxhash64(text_or_empty()),
    }


def null_safe_key(label: Column) -> Column:
    """Build a non-null join key for a source or language, keeping null distinct from every string."""
    return F.coalesce(F.concat(F.lit("="), label.cast("string")), F.lit(""))


def wrap_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns under ``ROW_STRUCT`` to avoid name collisions with the working columns."""
    return df.select(
        F.struct("*").alias(ROW_STRUCT),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unwrap_columns(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_columns` and append ``result_columns``, replacing same-named ones."""
    passthrough_names = [
        name
        for name in df.schema[ROW_STRUCT].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col(ROW_STRUCT)[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in result_columns.items()),
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it, even inside higher-order functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def split_into_blocks(text: Column) -> Column:
    """Split a text into blocks of ``BLOCK_CHARACTERS``, allowing random access without scanning from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), 0)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as compressed Parquet and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    # Force a GC: Spark frees shuffle files when their plan is garbage-collected, which can otherwise take 30 minutes.
    spark._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def num_partitions_for(total_size: float, partition_size: float) -> int:
    return max(math.ceil(total_size / partition_size), 1)


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value between 0 and 1 that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)
