-- Intake register flags after matching the visit history. (DuckDB)
SELECT i.order_number, CAST(CASE WHEN i.performed = 0 AND EXISTS (SELECT 1 FROM repair_visits h WHERE h.carriage_code = (CASE WHEN i.carriage_number IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(i.carriage_number, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)
                 AND h.repair_date = i.last_maintenance_date
                 AND (CASE WHEN h.factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(h.factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = (CASE WHEN i.last_maintenance_factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(i.last_maintenance_factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)
                 AND (CASE WHEN h.repair_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(h.repair_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = (CASE WHEN i.last_maintenance_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(i.last_maintenance_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)) THEN 1 ELSE i.performed END AS INTEGER) AS performed
FROM intake_log i
