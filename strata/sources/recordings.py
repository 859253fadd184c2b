"""Reading recordings: one row per recording, an id, numeric features and a label.

Column order carries meaning (pruning keeps the earlier of two correlated
features), so every reader keeps the file's column order as the feature order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import sql
from strata.sources.schema import file_fault, read_raw, recordings_schema, with_schema

ID_COL = "id"
LABEL_COL = "class"


@dataclass(frozen=True)
class Layout:
    """Names of the key column, the label column and the ordered features."""

    id_col: str
    label_col: str
    features: tuple[str, ...]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def feature_columns(df: DataFrame, id_col: str = ID_COL, label_col: str = LABEL_COL) -> list[str]:
    """Numeric columns other than the key and the label, in table order (exact names)."""
    return [
        f.name
        for f in df.schema.fields
        if f.name not in (id_col, label_col) and isinstance(f.dataType, T.NumericType)
    ]


def layout_of(df: DataFrame, id_col: str = ID_COL, label_col: str = LABEL_COL) -> Layout:
    names = [f.name for f in df.schema.fields]
    for required in (id_col, label_col):
        if required not in names:
            raise ValueError(f"recordings lack the column {required!r}")
    return Layout(id_col, label_col, tuple(feature_columns(df, id_col, label_col)))


def read_recordings(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read recordings from Parquet or a headed CSV, held against a stored schema (by default that of the recordings).

    A file that lacks a column, has one too many, or holds another type is refused with a ``ValueError`` that names the
    column. A text file's types are those of its values, which takes a pass of its own. The columns come in the order of
    the schema, whatever that of the file. Values are returned as stored; NaN handling is the caller's choice (see
    ``nan_to_null``).
    """
    schema = schema or recordings_schema()
    raw = read_raw(spark, path, fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet"))
    fault = file_fault(raw, schema)
    if fault:
        raise ValueError(f"{path} is not a file of recordings: {fault[0]} {fault[1]!r}")
    return with_schema(raw, schema)


def nan_to_null(c: Column | str) -> Column:
    """A double value with NaN turned into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def with_nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the named columns to double and turn NaN into NULL, keeping column order."""
    wanted = set(columns)
    return df.selectExpr(
        *[
            f"{sql.nan_as_null(c)} AS {sql.quote(c)}" if c in wanted else sql.quote(c)
            for c in df.columns
        ]
    )


def recordings_as_map(df: DataFrame, layout: Layout) -> DataFrame:
    """One row per recording: id, a map of every feature name to its double value, label.

    NaN and NULL both become NULL map values, so each map has one entry per
    feature. Map keys are the exact column names.
    """
    values = sql.array_of(sql.nan_as_null(c) for c in layout.features)
    return df.selectExpr(
        sql.quote(layout.id_col),
        f"map_from_arrays({sql.names_array(layout.features)}, {values}) AS features",
        sql.quote(layout.label_col),
    )
