"""Files are held against the stored schema before anything is read from them."""

import pytest
from pyspark.sql import functions as F

from strata.plans import intake
from strata.sources.recordings import read_recordings
from strata.sources.schema import column_fault, parse_columns, recordings_schema

SCHEMA = parse_columns("id bigint, ppe, band_{08..10}, class int")


def write(df, path, fmt):
    df.write.option("header", True).format(fmt).save(path)
    return path


@pytest.fixture(scope="module")
def good(spark):
    rows = [(1, 0.5, 1.0, float("nan"), 3.0, 1), (None, None, -1e-300, 2.0, 1e17, 0), (1, 0.5, 1.0, float("nan"), 3.0, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_runs_of_columns_keep_order_and_padding():
    assert SCHEMA.names == ["id", "ppe", "band_08", "band_09", "band_10", "class"]
    assert len(recordings_schema()) == 755 and len(set(recordings_schema().names)) == 755


def test_the_schema_is_that_of_the_recordings(spark, data_dir):
    assert spark.read.parquet(f"{data_dir}/sf0.001/recordings.parquet").schema == recordings_schema()


def test_a_missing_column_is_named_before_one_too_many():
    assert column_fault(["id", "note", "ppe"], SCHEMA) == ("missing_column", "band_08")
    assert column_fault([*SCHEMA.names, "PPE"], SCHEMA) == ("extra_column", "PPE")
    assert column_fault([*SCHEMA.names, "id"], SCHEMA) == ("extra_column", "id")
    assert column_fault(SCHEMA.names[::-1], SCHEMA) is None


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_wrong_files_are_refused(spark, good, tmp_path, fmt):
    wrong = {
        "missing_column 'ppe'": good.drop("ppe"),
        "extra_column 'note'": good.withColumn("note", F.lit("x")),
        "wrong_type 'band_09'": good.withColumn("band_09", F.lit("high")),
        "wrong_type 'class'": good.withColumn("class", F.lit(0.5)),
    }
    for i, (reason, df) in enumerate(wrong.items()):
        with pytest.raises(ValueError, match=reason):
            read_recordings(spark, write(df, f"{tmp_path}/{i}", fmt), fmt, SCHEMA)
    turned = read_recordings(spark, write(good.select(*SCHEMA.names[::-1]), f"{tmp_path}/turned", fmt), fmt, SCHEMA)
    assert turned.schema == SCHEMA
    assert sorted(map(str, turned.collect())) == sorted(map(str, good.collect()))


def test_intake_loads_each_right_file_once(spark, good, tmp_path):
    files = {
        "a": (write(good, f"{tmp_path}/a", "csv"), "csv"),
        "b": (write(good.drop("ppe"), f"{tmp_path}/b", "parquet"), "parquet"),
        "c": (write(good.select(*SCHEMA.names[::-1]), f"{tmp_path}/c", "parquet"), "parquet"),
        "d": (write(good.limit(0), f"{tmp_path}/d", "parquet"), "parquet"),
    }
    out = f"{tmp_path}/out"
    intake.ingest_recordings(spark, {"a": files["a"], "b": files["b"]}, out, SCHEMA)
    # A run that stopped before its ledger entry: its rows are there, but do not count.
    good.withColumn("_file", F.lit("c")).write.parquet(f"{out}/loads/stopped")
    for _ in range(2):
        ledger = intake.ingest_recordings(spark, files, out, SCHEMA)
    got = {r["file"]: (r["n_rows"], r["status"], r["reason"], r["column_name"]) for r in ledger.collect()}
    assert ledger.count() == 4
    assert got == {"a": (3, "loaded", None, None), "b": (3, "refused", "missing_column", "ppe"), "c": (3, "loaded", None, None),
                   "d": (0, "loaded", None, None)}
    loaded = intake.ingested_recordings(spark, out, SCHEMA)
    assert loaded.columns == [*SCHEMA.names, "_file"]
    assert sorted(map(str, loaded.drop("_file").collect())) == sorted(map(str, good.union(good).collect()))
