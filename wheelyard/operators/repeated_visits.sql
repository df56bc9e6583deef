-- Visits loaded more than once: same carriage, date text, integer type and site. (DuckDB)
SELECT carriage_code, repair_date, (CASE WHEN repair_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(repair_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) AS repair_type, (CASE WHEN factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) AS factory,
       count(*) AS loads, list_sort(list(order_number)) AS order_numbers
FROM repair_visits
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
