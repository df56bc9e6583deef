-- Visits and carriages per site, year and work type. (DuckDB)
WITH v AS (
    SELECT (CASE WHEN factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) AS site_code, CAST(year(repair_date_iso) AS INTEGER) AS year,
           (CASE WHEN repair_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(repair_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) AS repair_type, carriage_code
    FROM repair_visits WHERE repair_date_iso IS NOT NULL
)
SELECT site_code, year, repair_type,
       (SELECT min(regexp_replace(factory_name, '^\s+|\s+$', '', 'g')) FROM factories f WHERE (CASE WHEN f.factory_code IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(f.factory_code, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = v.site_code) AS factory_name,
       (SELECT min(value) FROM code_dictionary d WHERE d.block = 'repair_type' AND (CASE WHEN d.key IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(d.key, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = v.repair_type) AS repair_type_name,
       count(*) AS visits, count(DISTINCT carriage_code) AS carriages
FROM v GROUP BY site_code, year, repair_type
