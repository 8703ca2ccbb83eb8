"""Column validation and transformation helpers. None of them triggers a Spark job."""

from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coopwatch.schema import TableSchema, quoted


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case all column names."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing the required columns that are missing or duplicated."""
    column_counts = Counter(df.columns)
    errors = {
        "Missing columns": [name for name in required if column_counts[name] == 0],
        "Repeated columns": [name for name in required if column_counts[name] > 1],
    }
    if any(errors.values()):
        raise ValueError(
            "; ".join(
                f"{error}: {', '.join(names)}"
                for error, names in errors.items()
                if names
            )
        )
    return df


def cast_to_schema(
    df: DataFrame, schema: TableSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` columns cast to their types with NaN replaced by null."""

    def build_cast_expr(name: str, dtype: str) -> str:
        expr = f"CAST({quoted(name)} AS {dtype})"
        if dtype in ("float", "double"):
            expr = f"nanvl({expr}, CAST(NULL AS {dtype}))"
        return f"{expr} AS {quoted(name)}"

    return df.selectExpr(
        *map(quoted, keep),
        *(build_cast_expr(name, dtype) for name, dtype in schema.items()),
    )


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot numeric ``columns`` to long format, with names in ``name_col`` and values as doubles in ``value_col``."""
    id_cols, columns = list(map(quoted, id_cols)), list(map(quoted, columns))
    cast_df = df.selectExpr(
        *id_cols, *(f"CAST({column} AS double) AS {column}" for column in columns)
    )
    return cast_df.unpivot(id_cols, columns, name_col, value_col)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: TableSchema
) -> DataFrame:
    """Create a DataFrame from a small, possibly empty list of Python rows, embedded in the query plan."""
    if not rows:
        return (
            spark.range(0)
            .selectExpr(
                *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
            )
            .limit(0)
        )
    return cast_to_schema(
        spark.createDataFrame(pa.table(dict(zip(schema, map(list, zip(*rows)))))),
        schema,
    )
