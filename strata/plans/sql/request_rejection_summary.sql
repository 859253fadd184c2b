-- Requests per validation outcome.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id,
           regexp_replace(body, '([:\[,]\s*)(-?Infinity|NaN)(\s*[,}\]])', '\1"\2"\3', 'g') AS body
    FROM requests
),
parsed AS (
    SELECT request_id, body,
           CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS top
    FROM r
),
f AS (
    SELECT request_id, top,
           CASE WHEN top IS NOT NULL AND json_type(top, '$.features') = 'OBJECT'
                THEN json_extract(top, '$.features') END AS features
    FROM parsed
),
vals AS (
    SELECT request_id, bool_and(
               CASE json_type(json_extract(features, '$."' || replace(k, '"', '\\"') || '"'))
                    WHEN 'BIGINT' THEN TRUE WHEN 'UBIGINT' THEN TRUE WHEN 'HUGEINT' THEN TRUE
                    WHEN 'DOUBLE' THEN isfinite(CAST(json_extract(features, '$."' || replace(k, '"', '\\"') || '"') AS DOUBLE))
                    WHEN 'VARCHAR' THEN regexp_full_match(
                        json_extract_string(features, '$."' || replace(k, '"', '\\"') || '"'),
                        '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                        AND coalesce(isfinite(TRY_CAST(trim(json_extract_string(features, '$."' || replace(k, '"', '\\"') || '"')) AS DOUBLE)), FALSE)
                    ELSE FALSE END) AS ok
    FROM (SELECT request_id, features, unnest(json_keys(features)) AS k FROM f WHERE features IS NOT NULL)
    GROUP BY request_id
),
m AS (
    SELECT f.request_id, f.features, f.top IS NOT NULL AND f.features IS NOT NULL AS body_ok,
           coalesce(vals.ok, TRUE) AS values_ok,
           CASE WHEN f.features IS NULL THEN NULL
                WHEN list_contains(json_keys(f.top), 'model') THEN json_extract_string(f.top, '$.model')
                ELSE 'logistic_regression' END AS model
    FROM f LEFT JOIN vals USING (request_id)
),
v AS (
    SELECT m.*, c.features AS manifest, c.coefficients, c.intercept, c.model IS NOT NULL AS in_catalog,
           m.model IN ('logistic_regression', 'random_forest', 'xgboost') AS allowed
    FROM m LEFT JOIN model_catalog c ON c.model = m.model
),
out AS (
    SELECT request_id, model, features, coefficients, intercept, manifest,
           CASE WHEN body_ok AND values_ok AND allowed AND in_catalog
                THEN list_filter(manifest, lambda x: NOT list_contains(json_keys(features), x))
                ELSE CAST([] AS VARCHAR[]) END AS missing,
           CASE WHEN NOT body_ok THEN 'bad_body' WHEN NOT values_ok THEN 'bad_value'
                WHEN model IS NULL OR NOT allowed THEN 'unknown_model'
                WHEN NOT in_catalog THEN 'model_unavailable' END AS early
    FROM v
),
validated AS (
    SELECT request_id, model, features, coefficients, intercept, manifest, missing,
           CAST(CASE WHEN early = 'model_unavailable' THEN 503 WHEN early IS NOT NULL THEN 422
                     WHEN len(missing) > 0 THEN 422 ELSE 200 END AS INT) AS status,
           CASE WHEN early IS NOT NULL THEN early WHEN len(missing) > 0 THEN 'missing_features' END AS reason
    FROM out
)
SELECT status, reason, count(*) AS n_requests FROM validated GROUP BY status, reason
