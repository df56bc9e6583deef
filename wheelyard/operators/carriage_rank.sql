-- Rank of shown carriages by code. (DuckDB)
SELECT carriage_code, CAST(row_number() OVER (ORDER BY carriage_code) AS BIGINT) AS rank
FROM carriages WHERE is_ignored = 0
