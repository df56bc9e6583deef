-- Days between consecutive visits, summarised per carriage type. (DuckDB)
WITH v AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY carriage_code
                                   ORDER BY repair_date_iso ASC NULLS FIRST, order_number) AS INTEGER) AS visit_no,
           count(*) OVER (PARTITION BY carriage_code) AS n_visits
    FROM repair_visits
),
g AS (
    SELECT carriage_code,
           date_diff('day', lag(repair_date_iso) OVER (PARTITION BY carriage_code ORDER BY visit_no), repair_date_iso) AS days
    FROM v
)
SELECT c.type, count(*) AS intervals, avg(days) AS mean_days, CAST(max(days) AS INTEGER) AS max_days,
       CAST(sum(CASE WHEN days = 0 THEN 1 ELSE 0 END) AS BIGINT) AS same_day
FROM g LEFT JOIN carriages c USING (carriage_code)
WHERE days IS NOT NULL
GROUP BY c.type
