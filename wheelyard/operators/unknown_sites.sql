-- Site codes used by visits that the site register lacks. (DuckDB)
SELECT (CASE WHEN factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) AS site_code, count(*) AS visits, list_sort(list(DISTINCT factory)) AS spellings
FROM repair_visits
WHERE (CASE WHEN factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) IS NOT NULL
  AND (CASE WHEN factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) NOT IN (SELECT (CASE WHEN factory_code IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(factory_code, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) FROM factories WHERE factory_code IS NOT NULL)
GROUP BY 1
