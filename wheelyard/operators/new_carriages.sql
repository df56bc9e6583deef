-- Carriages with visits but no register row. (DuckDB)
SELECT carriage_code, count(*) AS visits FROM repair_visits
WHERE carriage_code NOT IN (SELECT carriage_code FROM carriages WHERE carriage_code IS NOT NULL)
GROUP BY carriage_code
