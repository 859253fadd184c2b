"""The feature manifest: the ordered feature names a model is trained and served with.

Stored as JSON lines of (pos, feature), so any engine can read it back in
order. Reading an absent manifest is an error, never an empty list.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "pos int, feature string"


def write_manifest(spark: SparkSession, features: list[str], path: str) -> None:
    """Write the ordered list, replacing a manifest written before at ``path``."""
    rows = [(i, f) for i, f in enumerate(features)]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(path)


def read_manifest_frame(spark: SparkSession, path: str) -> DataFrame:
    """The manifest as (pos, feature) rows; raises when nothing is stored at ``path``."""
    try:
        df = spark.read.schema(MANIFEST_SCHEMA).json(path)
        df.limit(1).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no feature manifest at {path}") from err
    return df.select(F.col("pos").cast("int"), "feature")


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    """The manifest as a list in position order (sized by the feature count)."""
    rows = read_manifest_frame(spark, path).orderBy("pos").collect()
    if not rows:
        raise FileNotFoundError(f"empty feature manifest at {path}")
    return [r["feature"] for r in rows]
