-- Previous and next visit of every visit and its last-visit flag. (DuckDB)
WITH v AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY carriage_code
                                   ORDER BY repair_date_iso ASC NULLS FIRST, order_number) AS INTEGER) AS visit_no,
           count(*) OVER (PARTITION BY carriage_code) AS n_visits
    FROM repair_visits
)
SELECT order_number, carriage_code, visit_no,
       lag(order_number) OVER (PARTITION BY carriage_code ORDER BY visit_no) AS prev_order_number,
       lead(order_number) OVER (PARTITION BY carriage_code ORDER BY visit_no) AS next_order_number,
       visit_no = n_visits AS is_last
FROM v
