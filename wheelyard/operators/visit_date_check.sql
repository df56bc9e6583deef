-- Visits whose date text is not a real dd.mm.yyyy date or disagrees with the date column. (DuckDB)
SELECT order_number, carriage_code, repair_date, repair_date_iso, problem FROM (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_full_match(repair_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}'), false)
                  OR try_strptime(repair_date, '%d.%m.%Y') IS NULL THEN 'unparseable'
                WHEN repair_date_iso IS NULL
                  OR repair_date_iso <> CAST(try_strptime(repair_date, '%d.%m.%Y') AS DATE) THEN 'mismatch'
           END AS problem
    FROM repair_visits)
WHERE problem IS NOT NULL
