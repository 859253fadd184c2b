"""Request validation against an independent reading of the rules, and scoring."""

import json
import math
import re

import pytest

from strata.operators.scoring import score_linear_requests, validate_requests
from strata.sources.catalog import CATALOG_SCHEMA

MANIFEST = ["ppe", "dfa", "gender"]
ALLOWED = ("logistic_regression", "random_forest", "xgboost")
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def catalog(spark):
    import datetime as dt

    t = dt.datetime(2026, 5, 1)
    rows = [
        ("logistic_regression", "logistic", "m/lr", t, MANIFEST, [0.5, -2.0, 1.0], 0.25, "{}"),
        ("random_forest", "random_forest", "m/rf", t, ["ppe", "dfa"], None, None, "{}"),
        ("logistic_regression_v0", "logistic", "m/v0", t, ["ppe"], [1.0], 0.0, "{}"),
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def expected(body, manifests):
    """Status and reason by the rules, written independently of the Spark code."""
    try:
        top = json.loads(body) if body is not None else None
    except ValueError:
        top = None
    if not isinstance(top, dict) or not isinstance(top.get("features"), dict):
        return 422, "bad_body"
    for v in top["features"].values():
        if isinstance(v, bool) or v is None:
            return 422, "bad_value"
        if isinstance(v, (int, float)):
            if not math.isfinite(v):
                return 422, "bad_value"
        elif not (isinstance(v, str) and DECIMAL.match(v) and math.isfinite(float(v))):
            return 422, "bad_value"
    model = top["model"] if "model" in top else "logistic_regression"
    if model not in ALLOWED:
        return 422, "unknown_model"
    if model not in manifests:
        return 503, "model_unavailable"
    if any(f not in top["features"] for f in manifests[model]):
        return 422, "missing_features"
    return 200, None


# Request bodies below are made up for the test.
BODIES = [
    '{"features": {"ppe": 1.5, "dfa": 0.2, "gender": 1}} trailing',
    '{"features": {"ppe": 1.5, "dfa": 0.2, "gender": 1}}}',
    '{"features": {"ppe": 1.5, "dfa": 0.2, "gender": 1}}, {}',
    "{'features': {'ppe': 1.5, 'dfa': 0.2, 'gender': 1}}",
    '{"features": "{\\"ppe\\": 1.5, \\"dfa\\": 0.2, \\"gender\\": 1}"}',
    '[{"features": {"ppe": 1.5, "dfa": 0.2, "gender": 1}}]',
    "",
    '{"features": {"ppe": 1.5, "dfa": 0.2, "gender": 1}}',
    '{"features": {"ppe": "2.5", "dfa": 0.2, "gender": 1, "extra": 4}, "model": "logistic_regression"}',
    '{"features": {"ppe": NaN, "dfa": 0.2, "gender": 1}}',
    '{"features": {"ppe": Infinity, "dfa": 0.2, "gender": 1}}',
    '{"features": {"ppe": "1,25", "dfa": 0.2, "gender": 1}}',
    '{"features": {"ppe": null, "dfa": 0.2, "gender": 1}}',
    '{"features": {"ppe": 1, "dfa": 0.2}}',
    '{"features": {"PPE": 1, "dfa": 0.2, "gender": 0}}',
    '{"features": {"ppe": 1, "dfa": 0.2, "gender": 0}, "model": "svm"}',
    '{"features": {"ppe": 1, "dfa": 0.2, "gender": 0}, "model": null}',
    '{"features": {"ppe": 1, "dfa": 0.2, "gender": 0}, "model": " random_forest"}',
    '{"features": {"ppe": 1}, "model": "xgboost"}',
    '{"features": {"ppe": 1, "dfa": 2}, "model": "random_forest"}',
    '{"features": {"ppe": 1, "dfa": 2}, "model": "logistic_regression_v0"}',
    '{"features": [1, 2]}',
    '{"inputs": {"ppe": 1}}',
    '{"features": {"ppe": 1',
    None,
    '{"features": {"ppe": "NaN", "dfa": 0.2, "gender": 1}}',
    '{"features": {"ppe": "1e-3", "dfa": -.5, "gender": 1}}',
]


def test_validation_follows_the_rules(spark):
    import datetime as dt

    t = dt.datetime(2026, 5, 1)
    rows = [(i, t, b) for i, b in enumerate(BODIES)] + [(0, t + dt.timedelta(hours=1), BODIES[0])]
    requests = spark.createDataFrame(rows, "request_id bigint, sent_at timestamp, body string")
    got = {r["request_id"]: (r["status"], r["reason"]) for r in validate_requests(requests, catalog(spark)).collect()}
    manifests = {"logistic_regression": MANIFEST, "random_forest": ["ppe", "dfa"]}
    want = {i: expected(b, manifests) for i, b in enumerate(BODIES)}
    assert got == want


def test_scores_use_the_manifest_coefficients(spark):
    import datetime as dt

    t = dt.datetime(2026, 5, 1)
    body = '{"features": {"ppe": "2.5", "dfa": 0.5, "gender": 1, "other": 100}}'
    requests = spark.createDataFrame([(1, t, body)], "request_id bigint, sent_at timestamp, body string")
    out = score_linear_requests(validate_requests(requests, catalog(spark))).first()
    p = 1 / (1 + math.exp(-(0.25 + 0.5 * 2.5 - 2.0 * 0.5 + 1.0)))
    assert out["probability_disease"] == pytest.approx(round(p, 4))
    assert out["probability_healthy"] == pytest.approx(round(1 - p, 4))
    assert out["prediction"] == 1 and out["label"] == "Disease"
