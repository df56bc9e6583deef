-- Register after applying the edit batch as a keyed upsert. (DuckDB)
WITH e AS (
    SELECT DISTINCT * FROM carriage_edits WHERE field IN ('type', 'owner', 'decommission', 'factory', 'release_date', 'model', 'caliber', 'capacity', 'is_ignored')
),
w AS (
    SELECT *, row_number() OVER (PARTITION BY carriage_code, field
                                 ORDER BY edited_at DESC, value DESC NULLS LAST) AS rk
    FROM e
),
x AS (
    SELECT carriage_code,
           max(CASE WHEN field = 'type' AND rk = 1 THEN value END) AS type, max(CASE WHEN field = 'type' THEN 1 ELSE 0 END) AS has_type, max(CASE WHEN field = 'owner' AND rk = 1 THEN value END) AS owner, max(CASE WHEN field = 'owner' THEN 1 ELSE 0 END) AS has_owner, max(CASE WHEN field = 'decommission' AND rk = 1 THEN value END) AS decommission, max(CASE WHEN field = 'decommission' THEN 1 ELSE 0 END) AS has_decommission, max(CASE WHEN field = 'factory' AND rk = 1 THEN value END) AS factory, max(CASE WHEN field = 'factory' THEN 1 ELSE 0 END) AS has_factory, max(CASE WHEN field = 'release_date' AND rk = 1 THEN value END) AS release_date, max(CASE WHEN field = 'release_date' THEN 1 ELSE 0 END) AS has_release_date, max(CASE WHEN field = 'model' AND rk = 1 THEN value END) AS model, max(CASE WHEN field = 'model' THEN 1 ELSE 0 END) AS has_model, max(CASE WHEN field = 'caliber' AND rk = 1 THEN value END) AS caliber, max(CASE WHEN field = 'caliber' THEN 1 ELSE 0 END) AS has_caliber, max(CASE WHEN field = 'capacity' AND rk = 1 THEN value END) AS capacity, max(CASE WHEN field = 'capacity' THEN 1 ELSE 0 END) AS has_capacity, max(CASE WHEN field = 'is_ignored' AND rk = 1 THEN value END) AS is_ignored, max(CASE WHEN field = 'is_ignored' THEN 1 ELSE 0 END) AS has_is_ignored
    FROM w GROUP BY carriage_code
)
SELECT coalesce(c.carriage_code, x.carriage_code) AS carriage_code,
       CASE WHEN x.has_type = 1 THEN (CASE WHEN regexp_full_match(coalesce(x.type, ''), '\s*') THEN NULL ELSE x.type END) ELSE c.type END AS type, CASE WHEN x.has_owner = 1 THEN (CASE WHEN regexp_full_match(coalesce(x.owner, ''), '\s*') THEN NULL ELSE x.owner END) ELSE c.owner END AS owner, CASE WHEN x.has_decommission = 1 THEN (CASE WHEN regexp_full_match(coalesce(x.decommission, ''), '\s*') THEN NULL ELSE x.decommission END) ELSE c.decommission END AS decommission, CASE WHEN x.has_factory = 1 THEN (CASE WHEN regexp_full_match(coalesce(x.factory, ''), '\s*') THEN NULL ELSE x.factory END) ELSE c.factory END AS factory, CASE WHEN x.has_release_date = 1 THEN (CASE WHEN regexp_full_match(coalesce(x.release_date, ''), '\s*') THEN NULL ELSE x.release_date END) ELSE c.release_date END AS release_date, CASE WHEN x.has_model = 1 THEN (CASE WHEN regexp_full_match(coalesce(x.model, ''), '\s*') THEN NULL ELSE x.model END) ELSE c.model END AS model, CASE WHEN x.has_caliber = 1 THEN (CASE WHEN regexp_full_match(coalesce(x.caliber, ''), '\s*') THEN NULL ELSE x.caliber END) ELSE c.caliber END AS caliber, CASE WHEN x.has_capacity = 1 THEN (CASE WHEN regexp_full_match(coalesce(x.capacity, ''), '\s*') THEN NULL ELSE x.capacity END) ELSE c.capacity END AS capacity, CAST(CASE WHEN x.has_is_ignored = 1 THEN (CASE WHEN (CASE WHEN regexp_full_match(coalesce(x.is_ignored, ''), '\s*') THEN NULL ELSE x.is_ignored END) IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract((CASE WHEN regexp_full_match(coalesce(x.is_ignored, ''), '\s*') THEN NULL ELSE x.is_ignored END), '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) ELSE c.is_ignored END AS INTEGER) AS is_ignored
FROM carriages c FULL OUTER JOIN x ON x.carriage_code = c.carriage_code
