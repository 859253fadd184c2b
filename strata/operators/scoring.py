"""Validating and scoring requests, and batch scoring with saved linear models.

A request body is JSON text ``{"features": {name: value, ...}, "model": name}``.
Validation parses it once into a map of top-level keys to raw JSON text (so an
absent ``model`` key can be told from a null one), then parses ``features``
into a map of names to raw value text. Numbers and numeric strings are both
accepted; everything else is rejected with an HTTP-style status and reason.
The catalog (one row per saved model) is broadcast into the join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import sql
from strata.operators.models import predict
from strata.operators.trees import Forest, stored_nodes
from strata.session import ship_package
from strata.sources.catalog import catalog_side

ALLOWED_MODELS = ("logistic_regression", "random_forest", "xgboost")
DEFAULT_MODEL = "logistic_regression"
CLASS_NAMES = {0: "Healthy", 1: "Disease"}

# A feature value must be a decimal number: digits with an optional sign,
# fraction and exponent (surrounding spaces allowed).
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(text: str) -> str:
    """SQL: the double a value text holds, NULL unless it is a finite decimal number."""
    v = f"try_cast({text} AS DOUBLE)"
    return (
        f"CASE WHEN {text} RLIKE {sql.literal(DECIMAL_PATTERN)} AND NOT isnan({v}) "
        f"AND abs({v}) < double('Infinity') THEN {v} END"
    )


def earliest(rows: DataFrame) -> DataFrame:
    """One row per request_id, the one sent first; ``rows`` has ``sent_at``.

    Retries repeat a request's body, so they differ in nothing else. Done on
    narrow rows, after the bodies have been read.
    """
    others = [c for c in rows.columns if c != "request_id"]
    first = F.min_by(F.struct(*others), "sent_at").alias("_first")
    return rows.groupBy("request_id").agg(first).select("request_id", "_first.*")


def parse_requests(requests: DataFrame) -> DataFrame:
    """The parsed features and the model name of each row.

    A body must be one JSON object and nothing else, with names in double
    quotes, and ``features`` an object itself.
    Columns: request_id, sent_at, features (map of name to raw text), model
    (after defaulting; NULL for a bad body), body_ok, values_ok.
    """
    # As the only element of an array, a body with text after the object does not parse.
    # Read as a struct field, features given as a string or a list are NULL.
    strict = "map('allowSingleQuotes', 'false')"
    top = requests.selectExpr(
        "request_id",
        "sent_at",
        f"from_json(concat('[', body, ']'), 'array<map<string,string>>', {strict}) AS _all",
        f"from_json(concat('[', body, ']'), 'array<struct<features:map<string,string>>>', {strict}) AS _typed",
    ).selectExpr(
        "request_id",
        "sent_at",
        "CASE WHEN size(_all) = 1 AND get(_typed, 0).features IS NOT NULL THEN _all[0] END AS _top",
    )
    parsed = top.selectExpr(
        "request_id",
        "sent_at",
        "_top",
        "from_json(_top['features'], 'map<string,string>') AS features",
    )
    return parsed.selectExpr(
        "request_id",
        "sent_at",
        "features",
        "(_top IS NOT NULL AND features IS NOT NULL) AS body_ok",
        f"CASE WHEN _top IS NULL OR features IS NULL THEN NULL "
        f"WHEN map_contains_key(_top, 'model') THEN _top['model'] "
        f"ELSE {sql.literal(DEFAULT_MODEL)} END AS model",
        f"NOT exists(map_values(features), v -> ({_number('v')}) IS NULL) AS values_ok",
    )


def validate_requests(
    requests: DataFrame, catalog: DataFrame, allowed: tuple[str, ...] = ALLOWED_MODELS
) -> DataFrame:
    """``judge_requests`` for a table of requests, with one row per distinct request_id."""
    return earliest(judge_requests(requests, catalog, allowed))


def judge_requests(
    requests: DataFrame, catalog: DataFrame, allowed: tuple[str, ...] = ALLOWED_MODELS
) -> DataFrame:
    """Accept or reject each request, retries included; the first failure wins.

    422 ``bad_body``: body NULL, not JSON, or ``features`` missing or not an
    object. 422 ``bad_value``: a feature value (extras included) is NULL, not a
    decimal number, NaN or infinite. 422 ``unknown_model``: the name is not
    allowed (exact match) or NULL. 503 ``model_unavailable``: allowed but not in
    the catalog. 422 ``missing_features``: manifest names absent from the keys.
    Otherwise 200. Columns: request_id, sent_at, features, model, status,
    reason, missing (absent names in manifest order), and the catalog's kind,
    manifest, coefficients and intercept for the model.
    """
    parsed = parse_requests(requests)
    models = catalog_side(
        catalog.select(
            F.col("model").alias("_cat_model"),
            "kind",
            F.col("features").alias("manifest"),
            "coefficients",
            "intercept",
        )
    )
    allowed_sql = ", ".join(sql.literal(m) for m in allowed)
    joined = parsed.join(models, parsed["model"] == F.col("_cat_model"), "left")
    return joined.selectExpr(
        "request_id",
        "sent_at",
        "features",
        "model",
        "kind",
        "manifest",
        "coefficients",
        "intercept",
        "body_ok",
        "values_ok",
        "CASE WHEN body_ok AND values_ok AND model IN (" + allowed_sql + ") AND _cat_model IS NOT NULL "
        "THEN filter(manifest, f -> NOT map_contains_key(features, f)) "
        "ELSE CAST(array() AS array<string>) END AS missing",
    ).selectExpr(
        "*",
        "CASE WHEN NOT body_ok THEN 422 WHEN NOT values_ok THEN 422 "
        f"WHEN model IS NULL OR NOT model IN ({allowed_sql}) THEN 422 "
        "WHEN kind IS NULL THEN 503 WHEN size(missing) > 0 THEN 422 ELSE 200 END AS status",
        "CASE WHEN NOT body_ok THEN 'bad_body' WHEN NOT values_ok THEN 'bad_value' "
        f"WHEN model IS NULL OR NOT model IN ({allowed_sql}) THEN 'unknown_model' "
        "WHEN kind IS NULL THEN 'model_unavailable' WHEN size(missing) > 0 THEN 'missing_features' "
        "END AS reason",
    ).drop("body_ok", "values_ok")


def validation_outcomes(validated: DataFrame) -> DataFrame:
    """The validation result columns: request_id, model, status, reason, missing."""
    return validated.select("request_id", "model", F.col("status").cast("int"), "reason", "missing")


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Requests per (status, reason); reason NULL for accepted requests."""
    return validated.groupBy(F.col("status").cast("int").alias("status"), "reason").agg(
        F.count(F.lit(1)).alias("n_requests")
    )


def _margin_from_map() -> str:
    return (
        "intercept + aggregate(arrays_zip(manifest, coefficients), 0D, "
        "(acc, t) -> acc + t.coefficients * try_cast(features[t.manifest] AS DOUBLE))"
    )


def probability_columns(p: str, class_names: dict[int, str] | None = None) -> list[str]:
    """SQL for prediction, label and both rounded class probabilities from ``p``."""
    names = class_names or CLASS_NAMES
    pos, neg = names[1].lower(), names[0].lower()
    return [
        f"CAST(CASE WHEN {p} > 0.5 THEN 1 ELSE 0 END AS INT) AS prediction",
        f"CASE WHEN {p} > 0.5 THEN {sql.literal(names[1])} ELSE {sql.literal(names[0])} END AS label",
        f"round({p}, 4) AS {sql.quote('probability_' + pos)}",
        f"round(1 - {p}, 4) AS {sql.quote('probability_' + neg)}",
    ]


def request_outcomes(validated: DataFrame) -> DataFrame:
    """The outcome of each distinct request, and the class-1 probability ``p`` by a linear model."""
    accepted = "status = 200 AND coefficients IS NOT NULL"
    return earliest(
        validated.selectExpr(
            "request_id", "sent_at", "model", "status", "reason", "missing",
            f"CASE WHEN {accepted} THEN 1D / (1D + exp(-({_margin_from_map()}))) END AS p",
        )
    )


def request_values(validated: DataFrame) -> DataFrame:
    """The value of every manifest feature in each distinct accepted request: model, feature, value."""
    accepted = validated.where("status = 200").selectExpr(
        "request_id", "sent_at", "model", "manifest",
        "transform(manifest, f -> try_cast(features[f] AS DOUBLE)) AS vals",
    )
    return earliest(accepted).selectExpr("model", "inline(arrays_zip(manifest, vals)) AS (feature, value)")


def responses(outcomes: DataFrame, class_names: dict[int, str] | None = None) -> DataFrame:
    """Responses to the requests that a linear model has scored."""
    return outcomes.where("p IS NOT NULL").selectExpr("request_id", "model", *probability_columns("p", class_names))


def score_linear_requests(validated: DataFrame, class_names: dict[int, str] | None = None) -> DataFrame:
    """Responses for accepted requests whose model has coefficients (logistic).

    margin = intercept + sum of coefficient x value over the manifest (extra keys
    ignored); p = 1 / (1 + exp(-margin)).
    """
    accepted = validated.where((F.col("status") == 200) & F.col("coefficients").isNotNull())
    with_p = accepted.selectExpr(
        "request_id", "model", f"1D / (1D + exp(-({_margin_from_map()}))) AS _p"
    )
    return with_p.selectExpr("request_id", "model", *probability_columns("_p", class_names))


def linear_models(catalog: DataFrame) -> list[dict]:
    """Catalog rows with coefficients, collected: one small dict per model."""
    rows = catalog.where(F.col("coefficients").isNotNull()).select(
        "model", "features", "coefficients", "intercept"
    ).collect()
    out = []
    for r in rows:
        if len(r["features"]) != len(r["coefficients"]):
            raise ValueError(f"model {r['model']}: manifest and coefficients differ in length")
        out.append(
            {
                "model": r["model"],
                "features": list(r["features"]),
                "coefficients": [float(c) for c in r["coefficients"]],
                "intercept": float(r["intercept"] or 0.0),
            }
        )
    return out


def margin_sql(model: dict) -> str:
    """SQL for intercept + sum of coefficient x column over the model's manifest."""
    terms = [f"CAST({model['intercept']!r} AS DOUBLE)"]
    for f, c in zip(model["features"], model["coefficients"]):
        terms.append(f"CAST({c!r} AS DOUBLE) * {sql.as_double(f)}")
    return " + ".join(terms)


def linear_margins(entities: DataFrame, models: list[dict], id_col: str = "id") -> DataFrame:
    """Per (model, entity) with no NULL manifest feature: the margin of each linear model."""
    parts = []
    for m in models:
        complete = " AND ".join(f"{sql.quote(f)} IS NOT NULL" for f in m["features"]) or "TRUE"
        parts.append(
            entities.where(complete).selectExpr(
                f"{sql.literal(m['model'])} AS model",
                f"{sql.quote(id_col)} AS id",
                f"({margin_sql(m)}) AS margin",
            )
        )
    if not parts:
        spark = entities.sparkSession
        return spark.createDataFrame([], "model string, id bigint, margin double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_entities(entities: DataFrame, models: list[dict], id_col: str = "id") -> DataFrame:
    """Probability and prediction of each linear model for each complete entity."""
    return linear_margins(entities, models, id_col).selectExpr(
        "model",
        "id",
        "1D / (1D + exp(-margin)) AS probability",
        "CAST(CASE WHEN 1D / (1D + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS INT) AS prediction",
    )


def predict_from_margin(margins: DataFrame, class_names: dict[int, str] | None = None) -> DataFrame:
    """Responses from a margin alone: the logistic function gives the class-1 probability."""
    names = class_names or CLASS_NAMES
    pos, neg = names[1].lower(), names[0].lower()
    p = "1D / (1D + exp(-margin))"
    return margins.selectExpr(
        "model",
        "id",
        "margin",
        f"round({p}, 4) AS {sql.quote('probability_' + pos)}",
        f"round(1 - round({p}, 4), 4) AS {sql.quote('probability_' + neg)}",
    )


def linear_importance(catalog: DataFrame) -> DataFrame:
    """Per linear model and manifest entry: importance = |coefficient| on raw values."""
    rows = catalog.where(F.col("coefficients").isNotNull()).select(
        "model", F.arrays_zip(F.col("features").alias("feature"), F.col("coefficients").alias("coef")).alias("z")
    )
    return rows.select("model", F.inline("z")).select(
        "model", "feature", F.abs(F.col("coef")).alias("importance")
    )


def saved_forests(catalog: DataFrame, trees: DataFrame) -> dict[str, Forest]:
    """The catalog's models without coefficients, from a table with one row per tree; one without trees is an error."""
    return {
        r["model"]: Forest.of(stored_nodes(trees, r["model"], r["features"]).toPandas(), r["kind"] == "boosted")
        for r in catalog.where("coefficients IS NULL").select("model", "kind", "features").collect()
    }


def outcomes_by_any_model(judged: DataFrame, forests: dict[str, Forest]) -> DataFrame:
    """The outcome of each judged request, retries included, with the class-1 probability ``p`` by its own model."""
    ship_package(judged.sparkSession)
    shared = judged.sparkSession.sparkContext.broadcast(forests)
    narrow = judged.selectExpr(
        "request_id", "sent_at", "model", "int(status) AS status", "reason", "missing",
        f"CASE WHEN status = 200 AND coefficients IS NOT NULL THEN 1D / (1D + exp(-({_margin_from_map()}))) END AS p",
        "CASE WHEN status = 200 AND coefficients IS NULL "
        "THEN transform(manifest, f -> try_cast(features[f] AS DOUBLE)) END AS vals",
    )

    def run(batches):
        for batch in batches:
            p = batch["p"].to_numpy(zero_copy_only=False).copy()
            named, has_values = batch["model"], batch["vals"].is_valid()
            for name, forest in shared.value.items():
                own = pc.fill_null(pc.and_(has_values, pc.equal(named, name)), False).to_numpy(zero_copy_only=False)
                if own.any():
                    p[own] = forest.probability(np.array(batch["vals"].filter(pa.array(own)).to_pylist(), np.float64))
            place = batch.schema.get_field_index("p")
            yield batch.set_column(place, "p", pa.array(p, pa.float64(), from_pandas=True)).drop_columns(["vals"])

    return narrow.mapInArrow(run, narrow.drop("vals").schema)


def score_requests_with_model(
    validated: DataFrame,
    name: str,
    model,
    manifest: list[str],
    class_names: dict[int, str] | None = None,
) -> DataFrame:
    """Responses for accepted requests of one model, scored by the fitted pipeline itself.

    The manifest features are taken from each request's map (numeric strings as
    their number) into columns; the model's ``transform`` gives the class-1
    probability.
    """
    accepted = validated.where((F.col("status") == 200) & (F.col("model") == name))
    columns = accepted.selectExpr(
        "request_id",
        *[f"try_cast(features[{sql.literal(f)}] AS DOUBLE) AS {sql.quote(f)}" for f in manifest],
    )
    scored = predict(model, columns, id_col="request_id", name=name)
    return scored.selectExpr(
        "id AS request_id", "model", *probability_columns("probability_1", class_names)
    )
