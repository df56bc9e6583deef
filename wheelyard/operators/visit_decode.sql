-- Work type and site names of every visit. (DuckDB)
SELECT order_number, (SELECT min(value) FROM code_dictionary d WHERE d.block = 'repair_type' AND (CASE WHEN d.key IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(d.key, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = (CASE WHEN v.repair_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(v.repair_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)) AS repair_type_name, coalesce((SELECT min(factory_name) FROM factories f WHERE (CASE WHEN f.factory_code IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(f.factory_code, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = (CASE WHEN v.factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(v.factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)), v.factory) AS factory_name,
       right('0000' || regexp_extract(v.factory, '^[0-9]+'), 4) AS site_code
FROM repair_visits v
