"""Pruning, scaling, chi-squared and top-k on hand-worked cases."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from strata.operators import correlation
from strata.operators.correlation import pairwise_correlation
from strata.operators.selection import chi2_scores, greedy_keep, minmax_scale, prune_correlated, select_k_best
from strata.sources.recordings import Layout


def table(spark, cols: dict, label):
    names = list(cols)
    rows = [tuple([i] + [float(cols[c][i]) for c in names] + [label[i]]) for i in range(len(label))]
    schema = "id bigint, " + ", ".join(f"`{c}` double" for c in names) + ", class int"
    return spark.createDataFrame(rows, schema), Layout("id", "class", tuple(names))


def test_chi2_on_scaled_sums(spark):
    df, lay = table(spark, {"x": [0, 0.25, 0.5, 1]}, [0, 0, 1, 1])
    score = chi2_scores(df, lay).first()["score"]
    assert score == pytest.approx(25 / 28)


def test_constant_feature_scores_null_and_scales_to_zero(spark):
    df, lay = table(spark, {"x": [1, 2, 3, 4], "c": [5, 5, 5, 5]}, [0, 1, 0, 1])
    scores = {r["feature"]: r["score"] for r in chi2_scores(df, lay).collect()}
    assert scores["c"] is None
    scaled = minmax_scale(df, lay).select("c").collect()
    assert {r["c"] for r in scaled} == {0.0}
    pairs = pairwise_correlation(df, ["x", "c"]).first()
    assert pairs["r"] is None


def test_tied_scores_keep_the_later_column(spark):
    df, lay = table(spark, {"a": [0, 1, 2, 9], "b": [0, 1, 2, 9], "z": [3, 1, 2, 3]}, [0, 0, 1, 1])
    best = select_k_best(df, lay, ["a", "b"], k=1).collect()
    assert [r["feature"] for r in best] == ["b"]
    everything = select_k_best(df, lay, ["a", "b", "z"], k=10).collect()
    assert len(everything) == 3


def test_greedy_chain_keeps_survivors_in_reverse():
    # r(a,b) and r(b,c) above the threshold, r(a,c) below: b goes, c stays.
    assert greedy_keep(3, [(0, 1), (1, 2)])[::-1] == [2, 0]


def test_prune_signed_and_absolute(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=40)
    noise = rng.normal(size=40)
    cols = {"a": a, "b": -a, "c": a + 0.01 * noise, "d": noise}
    df, lay = table(spark, cols, [i % 2 for i in range(40)])
    signed = prune_correlated(df, lay)
    assert signed.features == ("d", "b", "a")
    absolute = prune_correlated(df, lay, absolute=True)
    assert absolute.features == ("d", "a")


def test_pairwise_correlation_matches_pairwise_complete_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 4)) * np.array([1, 1e6, 1e-6, 3]) + np.array([0, 1e9, 5, -2])
    x[:, 1] += 0.5 * x[:, 0] * 1e6
    x[rng.random(size=x.shape) < 0.15] = np.nan
    names = ["p", "q", "r", "s"]
    rows = [tuple(None if math.isnan(v) else float(v) for v in row) for row in x]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(5)
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in pairwise_correlation(df, names).collect()}
    for i in range(4):
        for j in range(i + 1, 4):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            want = np.corrcoef(x[both, i], x[both, j])[0, 1]
            assert got[(names[i], names[j])] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_correlating_rows_takes_less_memory_than_the_rows():
    x = np.random.default_rng(1).normal(size=(50_000, 20))
    x[3, 4] = np.nan
    batch = pa.RecordBatch.from_arrays([*map(pa.array, np.ascontiguousarray(x.T))], names=[f"f{i}" for i in range(20)])
    tracemalloc.start()
    partial = list(correlation._partial_sums(20)([batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < x.nbytes
    pairs = pa.Table.from_batches(correlation._finish([f"f{i}" for i in range(20)])(partial)).to_pandas()
    want = pd.DataFrame(x).corr().to_numpy()
    off = pairs[pairs.a < pairs.b]
    assert off.r.to_numpy() == pytest.approx(want[off.a, off.b], abs=1e-12)
