"""Calibrated probabilities on small hand-worked cases."""

import pytest

from strata.operators import calibration


def test_neighbours_out_of_order_share_their_rate(spark, tmp_path):
    labels = {0.1: [0, 0], 0.2: [1], 0.3: [0, 0, 1], 0.9: [1]}
    rows = [(name, label, score * size) for name, size in (("a/b", 1), ("c", 10)) for score, own in labels.items() for label in own]
    counts = calibration.count_scores(spark.createDataFrame(rows, "model string, label int, score double"))
    assert calibration.save_calibrations(counts, str(tmp_path)) == ["a/b", "c"]
    for name in ("a/b", "c"):
        found = calibration.calibrate(counts, str(tmp_path), name).orderBy("score").collect()
        assert [row.calibrated for row in found] == pytest.approx([0, 0.5, 0.5, 1])
        assert sum(row.n * row.calibrated for row in found) == pytest.approx(sum(row.n_positive for row in found))
    new = spark.createDataFrame([("a/b", 0.0), ("a/b", 0.6), ("a/b", 2.0)], "model string, score double")
    assert [row.calibrated for row in calibration.calibrate(new, str(tmp_path), "a/b").collect()] == pytest.approx([0, 0.75, 1])


def test_no_scores_save_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "model string, label int, score double")
    assert calibration.save_calibrations(calibration.count_scores(empty), str(tmp_path)) == []
