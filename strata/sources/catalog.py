"""The model catalog: one row per saved model with its manifest and parameters.

Columns: model, kind ('logistic', 'random_forest' or 'boosted'), path,
saved_at, features (the manifest, in the order the model expects), and for
logistic models coefficients (one per manifest feature, on raw values) and
intercept; params is JSON text. The catalog is small (one row per model).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import sql
from strata.session import fresh_name

#: Names the folder of each version of a catalog; the latest one sorts last.
VERSION = "version"

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("saved_at", T.TimestampType(), False),
        T.StructField("features", T.ArrayType(T.StringType()), False),
        T.StructField("coefficients", T.ArrayType(T.DoubleType()), True),
        T.StructField("intercept", T.DoubleType(), True),
        T.StructField("params", T.StringType(), False),
    ]
)

# Size above which the catalog is joined by shuffle rather than broadcast.
BROADCAST_MODELS = 10_000


def read_catalog(spark: SparkSession, path: str, missing_ok: bool = False, version: str | None = None) -> DataFrame:
    """Read the catalog table; an absent catalog is an error unless ``missing_ok``.

    Of a catalog written by ``update_catalog`` this is the latest version, or the one named.
    """
    try:
        catalog = spark.read.parquet(path)
    except Exception as err:
        if missing_ok and ("PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err)):
            return spark.createDataFrame([], CATALOG_SCHEMA)
        raise
    if VERSION not in catalog.columns:
        return catalog
    version = version or catalog.agg(F.max(VERSION)).first()[0]
    return catalog.where(F.col(VERSION) == version).drop(VERSION)


def update_catalog(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Add models to the catalog at ``path``, or replace those of the same name, in one step.

    All rows go to a new version, which is a single file: it is there or it is not, so a reader finds the old catalog until
    the new one is complete, also if the save stops halfway. Earlier versions stay readable.
    """
    earlier = read_catalog(spark, path, missing_ok=True)
    catalog = earlier.join(rows.select("model"), "model", "left_anti").unionByName(rows).select(*CATALOG_SCHEMA.names)
    now = dt.datetime.now(dt.timezone.utc)
    version = fresh_name(f"{now:%Y%m%dT%H%M%S.%f}")
    catalog.coalesce(1).write.parquet(f"{path}/{VERSION}={version}")
    return read_catalog(spark, path, version=version)


def catalog_side(catalog: DataFrame) -> DataFrame:
    """The catalog marked for broadcast when its row count is within bounds."""
    if catalog.count() <= BROADCAST_MODELS:
        return F.broadcast(catalog)
    return catalog


def list_models(catalog: DataFrame) -> DataFrame:
    """Every catalog row, stale ones included: model, kind, path, n_features, saved_at."""
    return catalog.select(
        "model", "kind", "path", F.size("features").cast("int").alias("n_features"), "saved_at"
    )


def list_features(catalog: DataFrame) -> DataFrame:
    """One row per model and manifest entry: model, pos, feature, feature_count."""
    return catalog.select(
        "model",
        F.posexplode("features").alias("pos", "feature"),
        F.size("features").cast("int").alias("feature_count"),
    ).select("model", F.col("pos").cast("int"), "feature", "feature_count")


def check_manifest_columns(catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Per model and manifest entry: whether the table has a column of exactly that name."""
    present = sql.names_array(columns) if columns else "CAST(array() AS array<string>)"
    return list_features(catalog).selectExpr(
        "model", "pos", "feature", f"array_contains({present}, feature) AS present"
    )


def require_manifest_columns(catalog: DataFrame, columns: list[str]) -> None:
    """Raise if a manifest names a column the table lacks (never fill a value)."""
    missing = (
        check_manifest_columns(catalog, columns)
        .where(~F.col("present"))
        .select("model", "feature")
        .collect()
    )
    if missing:
        listed = ", ".join(f"{r['model']}:{r['feature']}" for r in missing)
        raise ValueError(f"manifest features missing from the table: {listed}")
