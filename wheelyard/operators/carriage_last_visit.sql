-- Per carriage: visit count and the values of its highest-numbered visit. (DuckDB)
WITH v AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY carriage_code
                                   ORDER BY repair_date_iso ASC NULLS FIRST, order_number) AS INTEGER) AS visit_no,
           count(*) OVER (PARTITION BY carriage_code) AS n_visits
    FROM repair_visits
)
SELECT carriage_code, n_visits AS visits, order_number AS last_order_number,
       repair_date_iso AS last_repair_date_iso, repair_type AS last_repair_type, factory AS last_factory
FROM v WHERE visit_no = n_visits
