"""The intake job: delivered recording files in, one table of recordings and a record of every file out.

Layout of an intake folder::

    loads/<name>/   the rows of one attempt to load some files, in the stored column order
    ledger/         one row for each file that was judged; it names the load that holds the file's rows

A file's rows count once the ledger names their load. The ledger is written last, as a single file for each run, so a run
that stops halfway leaves no trace in the table, and the next one loads the same files again.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import sql
from strata.session import fresh_name
from strata.sources.schema import file_fault, read_raw, recordings_schema, with_schema

LEDGER = "file string, format string, n_rows bigint, status string, reason string, column_name string, load string"


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file that was judged so far, with its outcome."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{out_dir}/ledger")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], LEDGER)


def ingested_recordings(spark: SparkSession, out_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """All loaded rows, with the name of the file that each came from (``_file``)."""
    schema = schema or recordings_schema()
    whole = T.StructType([*schema.fields, T.StructField("_file", T.StringType())])
    loads = [r[0] for r in read_ledger(spark, out_dir).where("load IS NOT NULL").select("load").distinct().collect()]
    return spark.read.schema(whole).parquet(*[f"{out_dir}/loads/{load}" for load in loads]) if loads else spark.createDataFrame([], whole)


def ingest_recordings(
    spark: SparkSession, files: dict[str, tuple[str, str]], out_dir: str, schema: T.StructType | None = None
) -> DataFrame:
    """Load the files that match the stored schema, refuse the others with a reason, and return the ledger.

    ``files`` gives the path and format (``csv`` or ``parquet``) of each file by name. A file whose name is in the ledger
    is not looked at again. Columns may stand in any order; a missing, additional or mistyped one refuses the file
    (``missing_column``, ``extra_column``, ``wrong_type``), and ``column_name`` tells which it is.
    """
    schema = schema or recordings_schema()
    known = {r[0] for r in read_ledger(spark, out_dir).select("file").collect()}
    load, judged, accepted = fresh_name("load"), [], []
    for name, (path, fmt) in files.items():
        if name in known:
            continue
        raw = read_raw(spark, path, fmt)
        reason, column = file_fault(raw, schema) or (None, None)
        if reason:
            judged.append((name, fmt, raw.count(), "refused", reason, column, None))
        else:
            judged.append((name, fmt, None, "loaded", None, None, load))
            accepted.append(with_schema(raw, schema).withColumn("_file", F.lit(name)))
    if accepted:
        functools.reduce(DataFrame.union, accepted).write.parquet(f"{out_dir}/loads/{load}")
    if judged:
        rows = spark.createDataFrame(judged, LEDGER)
        if accepted:
            counts = spark.read.parquet(f"{out_dir}/loads/{load}").groupBy(F.col("_file").alias("file")).agg(F.count("*").alias("_n"))
            rows = rows.join(counts, "file", "left").withColumn("n_rows", F.coalesce("n_rows", "_n", F.lit(0))).drop("_n")
        rows.select(*T.StructType.fromDDL(LEDGER).names).coalesce(1).write.mode("append").parquet(f"{out_dir}/ledger")
    return read_ledger(spark, out_dir)


def intake_report(spark: SparkSession, out_dir: str, feature: str = "dfa") -> DataFrame:
    """The ledger, with the mean of one feature over each loaded file's values that are neither NULL nor NaN."""
    means = ingested_recordings(spark, out_dir).groupBy(F.col("_file").alias("file")).agg(
        F.expr(f"avg({sql.nan_as_null(feature)})").alias(f"mean_{feature}"))
    return read_ledger(spark, out_dir).join(means, "file", "left").drop("load")
