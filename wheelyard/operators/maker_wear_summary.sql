-- Average rim wear per year by wheel-set maker. (DuckDB)
WITH v AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY carriage_code
                                   ORDER BY repair_date_iso ASC NULLS FIRST, order_number) AS INTEGER) AS visit_no,
           count(*) OVER (PARTITION BY carriage_code) AS n_visits
    FROM repair_visits
),
fv AS (
    SELECT carriage_code, max(CASE WHEN visit_no = 1 THEN repair_date_iso END) AS d1,
           max(CASE WHEN visit_no = 2 THEN repair_date_iso END) AS d2
    FROM v GROUP BY carriage_code
),
excl AS (
    SELECT v.order_number FROM v JOIN fv USING (carriage_code)
    WHERE (year(fv.d2) - year(fv.d1) > 4 OR year(fv.d2) - year(fv.d1) IS NULL) AND v.repair_date_iso = fv.d1
),
s AS (
    SELECT * FROM (
    SELECT order_number, carriage_code, repair_type, repair_date_iso, factory, axis_manufacturer11 AS axis_manufacturer, axis11 AS axis_number, axis_year11 AS axis_year, r_rim11 AS r_rim, l_rim11 AS l_rim, r_ridge11 AS r_ridge, l_ridge11 AS l_ridge, coalesce(axis_manufacturer11, '') || '-' || coalesce(axis11, '') || '-' || coalesce(right(axis_year11, 2), '') AS axis FROM repair_visits WHERE order_number NOT IN (SELECT order_number FROM excl)
    UNION ALL SELECT order_number, carriage_code, repair_type, repair_date_iso, factory, axis_manufacturer12 AS axis_manufacturer, axis12 AS axis_number, axis_year12 AS axis_year, r_rim12 AS r_rim, l_rim12 AS l_rim, r_ridge12 AS r_ridge, l_ridge12 AS l_ridge, coalesce(axis_manufacturer12, '') || '-' || coalesce(axis12, '') || '-' || coalesce(right(axis_year12, 2), '') AS axis FROM repair_visits WHERE order_number NOT IN (SELECT order_number FROM excl)
    UNION ALL SELECT order_number, carriage_code, repair_type, repair_date_iso, factory, axis_manufacturer21 AS axis_manufacturer, axis21 AS axis_number, axis_year21 AS axis_year, r_rim21 AS r_rim, l_rim21 AS l_rim, r_ridge21 AS r_ridge, l_ridge21 AS l_ridge, coalesce(axis_manufacturer21, '') || '-' || coalesce(axis21, '') || '-' || coalesce(right(axis_year21, 2), '') AS axis FROM repair_visits WHERE order_number NOT IN (SELECT order_number FROM excl)
    UNION ALL SELECT order_number, carriage_code, repair_type, repair_date_iso, factory, axis_manufacturer22 AS axis_manufacturer, axis22 AS axis_number, axis_year22 AS axis_year, r_rim22 AS r_rim, l_rim22 AS l_rim, r_ridge22 AS r_ridge, l_ridge22 AS l_ridge, coalesce(axis_manufacturer22, '') || '-' || coalesce(axis22, '') || '-' || coalesce(right(axis_year22, 2), '') AS axis FROM repair_visits WHERE order_number NOT IN (SELECT order_number FROM excl)
    ) WHERE NOT starts_with(axis, '--')
),
m AS (SELECT axis, max(repair_date_iso) AS m FROM s GROUP BY axis),
carriers AS (SELECT DISTINCT s.axis, s.carriage_code, m.m FROM s JOIN m ON s.axis = m.axis AND s.repair_date_iso = m.m),
nxt AS (
    SELECT c.axis, c.carriage_code, (SELECT min(t.repair_date_iso) FROM s t
                                     WHERE t.carriage_code = c.carriage_code AND t.repair_date_iso > c.m) AS r
    FROM carriers c
),
removed AS (
    SELECT DISTINCT CAST(NULL AS BIGINT) AS order_number, x.carriage_code, t.repair_type, x.r AS repair_date_iso,
           t.factory, CAST(NULL AS VARCHAR) AS axis_manufacturer, CAST(NULL AS VARCHAR) AS axis_number,
           CAST(NULL AS VARCHAR) AS axis_year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim,
           CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge, x.axis, 'removed' AS status
    FROM nxt x JOIN s t ON t.carriage_code = x.carriage_code AND t.repair_date_iso = x.r
    WHERE x.r IS NOT NULL
),
hu AS (
    SELECT s.*, 'used' AS status FROM s
    UNION ALL SELECT * FROM removed
),
h AS (
    SELECT hu.*,
           CAST(row_number() OVER (PARTITION BY axis ORDER BY repair_date_iso ASC NULLS FIRST,
                                   CASE WHEN status = 'used' THEN 0 ELSE 1 END, order_number ASC NULLS FIRST,
                                   factory ASC NULLS FIRST, repair_type ASC NULLS FIRST, carriage_code,
                                   r_rim ASC NULLS FIRST, l_rim ASC NULLS FIRST, r_ridge ASC NULLS FIRST,
                                   l_ridge ASC NULLS FIRST) - 1 AS INTEGER) AS rownum
    FROM hu
),
ax AS (
    SELECT axis,
           min(repair_date_iso) AS start_date_iso, max(repair_date_iso) AS last_date_iso
    FROM h WHERE status = 'used' GROUP BY axis
),
ax2 AS (
    SELECT ax.*,
           (SELECT r_rim FROM h WHERE h.axis = ax.axis AND status = 'used' AND repair_date_iso = ax.start_date_iso ORDER BY order_number, r_rim, l_rim LIMIT 1) AS start_r_rim,
           (SELECT l_rim FROM h WHERE h.axis = ax.axis AND status = 'used' AND repair_date_iso = ax.start_date_iso ORDER BY order_number, r_rim, l_rim LIMIT 1) AS start_l_rim,
           (SELECT r_rim FROM h WHERE h.axis = ax.axis AND status = 'used' AND repair_date_iso = ax.last_date_iso ORDER BY order_number, r_rim, l_rim LIMIT 1) AS last_r_rim,
           (SELECT l_rim FROM h WHERE h.axis = ax.axis AND status = 'used' AND repair_date_iso = ax.last_date_iso ORDER BY order_number, r_rim, l_rim LIMIT 1) AS last_l_rim,
           (SELECT carriage_code FROM h WHERE h.axis = ax.axis AND status = 'used' AND repair_date_iso = ax.last_date_iso ORDER BY order_number, r_rim, l_rim LIMIT 1) AS last_carriage_code
    FROM ax
),
life AS (
    SELECT ax2.*, r.repair_date_iso AS end_date_iso, r.status,
           coalesce(r.repair_date_iso, DATE '2025-07-01') AS e_date_iso
    FROM ax2 LEFT JOIN (SELECT axis, repair_date_iso, status FROM h WHERE status = 'removed') r USING (axis)
),
life2 AS (
    SELECT *,
           round(date_diff('day', start_date_iso, e_date_iso) / 365.0, 2) AS duration_years,
           CAST(date_diff('day', start_date_iso, last_date_iso) AS INTEGER) AS sl_duration,
           CAST(date_diff('day', last_date_iso, e_date_iso) AS INTEGER) AS le_duration
    FROM life
),
life3 AS (
    SELECT *,
           CASE WHEN sl_duration = 0 THEN 0.0 ELSE abs(start_r_rim - last_r_rim) / sl_duration END AS r_rim_delta,
           CASE WHEN sl_duration = 0 THEN 0.0 ELSE abs(start_l_rim - last_l_rim) / sl_duration END AS l_rim_delta
    FROM life2
),
life4 AS (
    SELECT *,
           CAST(last_r_rim - round(le_duration * r_rim_delta) AS BIGINT) AS r_rim_expected,
           CAST(last_l_rim - round(le_duration * l_rim_delta) AS BIGINT) AS l_rim_expected
    FROM life3
),
one AS (SELECT DISTINCT axis, sl_duration, r_rim_delta, l_rim_delta FROM life4)
SELECT split_part(axis, '-', 1) AS maker, count(*) AS wheelsets,
       avg(r_rim_delta * 365) AS r_wear_mm_per_year, avg(l_rim_delta * 365) AS l_wear_mm_per_year
FROM one WHERE sl_duration > 0 GROUP BY 1
