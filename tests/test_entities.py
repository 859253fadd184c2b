"""Subject averaging, quarantine reasons and the recordings reader."""

import math
import os
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from strata.operators import correlation, entities
from strata.operators.entities import (
    conflicting_ids,
    count_problems,
    entity_means,
    recording_problems,
    split_clean,
    usable_recordings,
)
from strata.operators.selection import prune_correlated
from strata.plans.preprocess import clean_subjects
from strata.session import ARROW_BATCH_BYTES
from strata.sources.recordings import Layout, layout_of, read_recordings, recordings_as_map


def recordings(spark, rows):
    return spark.createDataFrame(rows, "id bigint, a double, b bigint, class int")


def test_mean_skips_null_and_nan_and_drops_null_ids(spark):
    df = recordings(spark, [(1, 1.0, 1, 1), (1, None, 1, 1), (1, math.nan, 1, 1), (1, 3.0, 1, 1), (None, 9.0, 1, 0)])
    lay = Layout("id", "class", ("a", "b"))
    rows = entity_means(df, lay).collect()
    assert len(rows) == 1 and rows[0]["a"] == 2.0 and rows[0]["b"] == 1.0


def test_conflicting_labels_average_and_are_quarantined(spark):
    df = recordings(spark, [(1, 1.0, 1, 0), (1, 2.0, 1, 1), (1, 3.0, 1, 1), (2, 1.0, 1, 0), (3, None, 2, 1)])
    lay = Layout("id", "class", ("a", "b"))
    ent = entity_means(df, lay)
    means = {r["id"]: r["class"] for r in ent.collect()}
    assert means[1] == pytest.approx(2 / 3)
    clean, quarantined = split_clean(ent, lay)
    assert [r["id"] for r in clean.collect()] == [2]
    assert {(r["id"], r["reason"]) for r in quarantined.collect()} == {(1, "label_conflict"), (3, "missing_value")}


def test_validate_recordings_reasons(spark):
    df = recordings(spark, [(None, 1.0, 1, 0), (1, math.nan, 1, 0), (1, 1.0, 1, 1), (2, 1.0, 1, 1)])
    lay = Layout("id", "class", ("a", "b"))
    problems = count_problems(recording_problems(df, lay, conflicting_ids(df, lay)), lay)
    got = {(r["id"], r["reason"]): r["n_rows"] for r in problems.collect()}
    assert got == {(None, "null_id"): 1, (1, "missing_value"): 1, (1, "label_conflict"): 2}


def test_csv_round_trip_keeps_order_and_values(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001", "recordings.parquet")
    parquet = read_recordings(spark, src)
    out = str(tmp_path / "recordings.csv")
    parquet.write.option("header", True).csv(out)
    csv = read_recordings(spark, out, fmt="csv")
    assert csv.columns == parquet.columns
    lay = layout_of(parquet)
    a = {(r["id"], tuple(sorted(r["features"].items()))) for r in recordings_as_map(parquet, lay).collect()}
    b = {(r["id"], tuple(sorted(r["features"].items()))) for r in recordings_as_map(csv, layout_of(csv)).collect()}
    assert a == b


def test_usable_rows_pass_unchanged(spark):
    df = recordings(spark, [(None, 1.0, 1, 0), (1, math.nan, 1, 0), (2, 1.0, 1, 1), (2, 2.0, 1, 1), (3, 1.0, 1, 0), (3, 1.0, 1, 1)])
    lay = Layout("id", "class", ("a", "b"))
    assert sorted(usable_recordings(df, lay, conflicting_ids(df, lay)).collect()) == sorted([r for r in df.collect() if r["id"] == 2])


def test_absent_manifest_is_an_error(spark, tmp_path):
    from strata.sources.manifest import read_manifest, write_manifest

    with pytest.raises(FileNotFoundError):
        read_manifest(spark, str(tmp_path / "nothing"))
    write_manifest(spark, ["b", "a"], str(tmp_path / "m"))
    write_manifest(spark, ["c", "b", "a"], str(tmp_path / "m"))
    assert read_manifest(spark, str(tmp_path / "m")) == ["c", "b", "a"]


def test_clean_and_quarantined_subjects_come_from_one_written_table(spark):
    rows = recordings(spark, [(1, 1.0, 1, 1), (2, None, 1, 0), (3, 2.0, 1, 0)])
    clean, quarantined = clean_subjects(rows, layout_of(rows))
    assert {r["id"] for r in clean.collect()} == {1, 3}
    assert [(r["id"], r["reason"]) for r in quarantined.collect()] == [(2, "missing_value")]
    assert quarantined.inputFiles() and set(quarantined.inputFiles()) == set(clean.inputFiles())


def test_wide_rows_reach_python_a_few_megabytes_at_a_time(spark, monkeypatch):
    def held_small(step):
        def run(batches):
            def small():
                for batch in batches:
                    assert batch.nbytes < 6 << 20
                    yield batch

            yield from step(small())

        return run

    names = [f"c{i}" for i in range(500)]
    rows = spark.range(0, 4000, 1, 1).selectExpr("id", *[f"rand({i}) AS {c}" for i, c in enumerate(names)], "int(id % 2) AS class")
    monkeypatch.setattr(entities, "_partial_sums", held_small(entities._partial_sums))
    partials = correlation._partial_sums
    monkeypatch.setattr(correlation, "_partial_sums", lambda d: held_small(partials(d)))
    layout = layout_of(rows)
    clean, _ = clean_subjects(rows, layout)
    assert clean.count() == 4000
    assert len(prune_correlated(clean.coalesce(1), layout).features) == 500
    assert ARROW_BATCH_BYTES not in spark.conf.getAll


def test_adding_up_recordings_takes_less_memory_than_the_recordings():
    rng = np.random.default_rng(0)
    ids, x = rng.integers(0, 900, 10_000), rng.normal(size=(10_000, 100))
    ids[:3_000], x[5, 7] = 5, np.nan
    batch = pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, np.ascontiguousarray(x.T))], names=["id", *[f"f{i}" for i in range(100)]])
    found, parts = {}, entities._partial_sums([batch])
    tracemalloc.start()
    for part in parts:
        for row in zip(*(part[name].to_numpy(zero_copy_only=False) for name in ("id", "sums", "counts"))):
            assert row[0] not in found
            found[row[0]] = row[1][7], row[2][7]
        del part
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < x.nbytes
    want = pd.Series(x[:, 7]).groupby(ids).agg(["sum", "count"])
    assert sorted(found) == list(want.index)
    assert np.array([found[i] for i in want.index]) == pytest.approx(want.to_numpy())
