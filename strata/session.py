"""Session helpers: the shared scratch folder and fresh output folders."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name shared storage. Only a local session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints, models and intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_name(label: str) -> str:
    """A name that no other run uses."""
    return f"{label}-{uuid.uuid4().hex[:12]}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for one run."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{fresh_name(label)}"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used for a table that several later steps read: they read the written copy
    instead of recomputing it (each reading only the columns it needs), its
    lineage is cut, and a lost executor loses nothing.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send rows to Python 4 MB at a time, unless the session has a limit of its own.

    Spark's limit is 64 MB, which rows of hundreds of columns fill. Each Python worker holds such a batch, and copies of it.
    """
    if ARROW_BATCH_BYTES in spark.conf.getAll:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session.

    Jobs that run Python on the executors (Arrow batch functions, grouped maps)
    import it there. On a cluster the package is installed on the executors
    (or passed with ``--py-files``); a local session gets a zip of it once.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.join(tempfile.mkdtemp(prefix="strata-package-"), "strata")
    archive = shutil.make_archive(base, "zip", root_dir=root, base_dir="strata")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
