"""Splits, oversampling and weights: exact sizes, independent of partitioning."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from strata.functions.ranking import rows_before
from strata.operators.sampling import balanced_weights, explain_sample, oversample, train_val_split
from strata.sources.recordings import Layout

LAYOUT = Layout("id", "class", ())


def subjects(spark, n_pos, n_neg, parts=3):
    rows = [(1000 + 7 * i, 1) for i in range(n_pos)] + [(10**6 + 11 * i, 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "id bigint, class int").repartition(parts)


def digest(seed, i):
    return hashlib.md5(f"{seed}:{i}".encode()).hexdigest()


def test_split_sizes_membership_and_invariance(spark):
    df = subjects(spark, 151, 50)
    got = {r["id"]: r["split"] for r in train_val_split(df, LAYOUT).collect()}
    ids = sorted(got)
    k = math.ceil(0.2 * len(ids) - 1e-12)
    want_val = set(sorted(ids, key=lambda i: (digest(10, i), i))[:k])
    assert {i for i, s in got.items() if s == "validation"} == want_val
    again = {r["id"]: r["split"] for r in train_val_split(df.repartition(7), LAYOUT).collect()}
    assert again == got


def test_split_size_uses_exact_decimal_ceiling(spark):
    df = subjects(spark, 10, 5)
    n_val = train_val_split(df, LAYOUT).where("split = 'validation'").count()
    assert n_val == 3


def test_stratified_split_per_class(spark):
    df = subjects(spark, 151, 50)
    counts = {(r["class"], r["split"]): r["count"] for r in train_val_split(df, LAYOUT, stratify=True).groupBy("class", "split").count().collect()}
    assert counts[(1, "validation")] == math.ceil(0.2 * 151)
    assert counts[(0, "validation")] == math.ceil(0.2 * 50)


def test_bucketed_ranks_equal_plain_ranks(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("v"), (F.col("id") % 3).alias("g"))
    bucketed = rows_before(df, F.col("v"), [F.col("v")], by=["g"], name="r", n_buckets=13)
    for row in bucketed.groupBy("g").agg(F.collect_list(F.struct("v", "r")).alias("x")).collect():
        pairs = sorted((p["v"], p["r"]) for p in row["x"])
        assert [r for _, r in pairs] == list(range(len(pairs)))


def test_oversample_balances_and_keeps_originals(spark):
    df = subjects(spark, 151, 50)
    out = oversample(df, LAYOUT).collect()
    assert len(out) == 302
    originals = [r for r in out if r["draw"] is None]
    assert sorted(r["id"] for r in originals) == sorted(r["id"] for r in df.collect())
    draws = sorted((r["draw"], r["id"]) for r in out if r["draw"] is not None)
    minority = sorted(r["id"] for r in df.collect() if r["class"] == 0)
    for j, i in draws:
        assert minority[int(digest(0, j)[:15], 16) % len(minority)] == i


def test_balanced_input_unchanged_and_one_class_fails(spark):
    df = subjects(spark, 20, 20)
    assert oversample(df, LAYOUT).count() == 40
    with pytest.raises(ValueError):
        oversample(subjects(spark, 5, 0), LAYOUT)


def test_balanced_weights(spark):
    df = subjects(spark, 3, 1)
    w = {r["class"]: r["weight"] for r in balanced_weights(df, LAYOUT).collect()}
    assert w[1] == pytest.approx(2 / 3) and w[0] == pytest.approx(2.0)


def test_explain_sample_is_smallest_digests(spark):
    df = subjects(spark, 80, 20)
    got = [r["id"] for r in explain_sample(df, LAYOUT, n=50).collect()]
    ids = [r["id"] for r in df.collect()]
    assert sorted(got) == sorted(sorted(ids, key=lambda i: (digest(0, i), i))[:50])


def test_large_groups_are_ranked_in_buckets(spark, monkeypatch):
    import strata.functions.ranking as ranking

    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 100)
    df = subjects(spark, 400, 150, parts=4)
    got = {r["id"]: r["split"] for r in train_val_split(df, LAYOUT).collect()}
    ids = sorted(got)
    want_val = set(sorted(ids, key=lambda i: (digest(10, i), i))[: math.ceil(0.2 * len(ids))])
    assert {i for i, s in got.items() if s == "validation"} == want_val
    out = oversample(df, LAYOUT).collect()
    minority = sorted(r["id"] for r in df.collect() if r["class"] == 0)
    for r in out:
        if r["draw"] is not None:
            assert minority[int(digest(0, r["draw"])[:15], 16) % len(minority)] == r["id"]


def test_split_counts_down_to_the_cut(spark, monkeypatch):
    """With few rows ordered at once, the digest is narrowed down in several steps, within classes too."""
    import strata.functions.ranking as ranking

    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 2)
    monkeypatch.setattr(ranking, "DIGEST_STEP", 1)
    df = subjects(spark, 90, 41, parts=3)
    got = {r["id"]: (r["class"], r["split"]) for r in train_val_split(df, LAYOUT, stratify=True).collect()}
    for label in (0, 1):
        ids = sorted((i for i, (c, _) in got.items() if c == label), key=lambda i: (digest(10, i), i))
        held = {i for i in ids if got[i][1] == "validation"}
        assert held == set(ids[: math.ceil(0.2 * len(ids))])
