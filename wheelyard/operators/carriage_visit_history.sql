-- Visit history of carriage 49999999 with numbers, names and codes. (DuckDB)
WITH v AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY carriage_code
                                   ORDER BY repair_date_iso ASC NULLS FIRST, order_number) AS INTEGER) AS visit_no,
           count(*) OVER (PARTITION BY carriage_code) AS n_visits
    FROM repair_visits
),
l AS (
    SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'axis' AS "group", 'axis11' AS slot, 1 AS num, axis11 AS serial, axis_manufacturer11 AS maker, axis_year11 AS year, r_rim11 AS r_rim, l_rim11 AS l_rim, r_ridge11 AS r_ridge, l_ridge11 AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'axis' AS "group", 'axis12' AS slot, 2 AS num, axis12 AS serial, axis_manufacturer12 AS maker, axis_year12 AS year, r_rim12 AS r_rim, l_rim12 AS l_rim, r_ridge12 AS r_ridge, l_ridge12 AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'axis' AS "group", 'axis21' AS slot, 3 AS num, axis21 AS serial, axis_manufacturer21 AS maker, axis_year21 AS year, r_rim21 AS r_rim, l_rim21 AS l_rim, r_ridge21 AS r_ridge, l_ridge21 AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'axis' AS "group", 'axis22' AS slot, 4 AS num, axis22 AS serial, axis_manufacturer22 AS maker, axis_year22 AS year, r_rim22 AS r_rim, l_rim22 AS l_rim, r_ridge22 AS r_ridge, l_ridge22 AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'frame' AS "group", 'r_frame1' AS slot, 2 AS num, r_frame1 AS serial, right_frame1_manufacturer AS maker, r_frame1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'frame' AS "group", 'l_frame1' AS slot, 1 AS num, l_frame1 AS serial, left_frame1_manufacturer AS maker, l_frame1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'frame' AS "group", 'r_frame2' AS slot, 4 AS num, r_frame2 AS serial, right_frame2_manufacturer AS maker, r_frame2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'frame' AS "group", 'l_frame2' AS slot, 3 AS num, l_frame2 AS serial, left_frame2_manufacturer AS maker, l_frame2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'beam' AS "group", 'beam1' AS slot, 1 AS num, beam1 AS serial, beam1_manufacturer AS maker, beam1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, n_visits, repair_date_iso, repair_type, factory, 'beam' AS "group", 'beam2' AS slot, 2 AS num, beam2 AS serial, beam2_manufacturer AS maker, beam2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
),
n AS (
    SELECT l.*,
           regexp_matches(coalesce(serial, ''), '[0-9]') AS filled,
           coalesce(nullif(ltrim(regexp_replace(coalesce(serial, ''), '[^0-9]', '', 'g'), '0'), ''), '0') AS d
    FROM l
),
pairs AS (
    SELECT x.order_number, x.slot, 'p' AS dir, x.serial AS xs, x.d AS a, m.serial AS ys, m.d AS b, m.filled AS yf
    FROM n x JOIN n m
      ON m.carriage_code = x.carriage_code AND m."group" = x."group" AND m.serial IS NOT NULL
     AND m.visit_no = CASE WHEN x.visit_no = 1 THEN 1 ELSE x.visit_no - 1 END
    UNION ALL
    SELECT x.order_number, x.slot, 'n' AS dir, x.serial, x.d, m.serial, m.d, m.filled
    FROM n x JOIN n m
      ON m.carriage_code = x.carriage_code AND m."group" = x."group" AND m.serial IS NOT NULL
     AND m.visit_no = CASE WHEN x.visit_no = x.n_visits THEN x.visit_no ELSE x.visit_no + 1 END
),
judged AS (
    SELECT *, a <> b AND CASE
             WHEN length(a) = length(b) THEN
                  levenshtein(a, b) = 1
               OR (len(list_filter(range(1, length(a) + 1), lambda k: substr(a, k, 1) <> substr(b, k, 1))) = 2
                   AND list_sort(list_transform(list_filter(range(1, length(a) + 1), lambda k: substr(a, k, 1) <> substr(b, k, 1)), lambda k: substr(a, k, 1)))
                     = list_sort(list_transform(list_filter(range(1, length(a) + 1), lambda k: substr(a, k, 1) <> substr(b, k, 1)), lambda k: substr(b, k, 1))))
             ELSE abs(length(a) - length(b)) <= 2 AND (
                    suffix(CASE WHEN length(a) > length(b) THEN a ELSE b END, CASE WHEN length(a) > length(b) THEN b ELSE a END)
                 OR prefix(CASE WHEN length(a) > length(b) THEN a ELSE b END, CASE WHEN length(a) > length(b) THEN b ELSE a END)
                 OR (abs(length(a) - length(b)) = 2
                     AND substr(CASE WHEN length(a) > length(b) THEN a ELSE b END, 2, least(length(a), length(b)))
                         = CASE WHEN length(a) > length(b) THEN b ELSE a END)
                 OR (abs(length(a) - length(b)) = 1 AND levenshtein(a, b) = 1))
           END AS is_near
    FROM pairs
),
per_dir AS (
    SELECT order_number, slot, dir, bool_or(ys = xs) AS found,
           CASE WHEN bool_or(ys = xs) THEN 0 ELSE sum(CASE WHEN yf AND is_near THEN 1 ELSE 0 END) END AS e
    FROM judged GROUP BY order_number, slot, dir
),
raw AS (
    SELECT n.*,
           CASE WHEN NOT n.filled THEN -1 WHEN coalesce(p.found, false) THEN 0 ELSE 1 END
         + CASE WHEN NOT n.filled THEN -1 WHEN coalesce(q.found, false) THEN 0 ELSE 2 END AS raw_action,
           CAST(CASE WHEN NOT n.filled THEN 0 ELSE coalesce(p.e, 0) + coalesce(q.e, 0) END AS INTEGER) AS err
    FROM n
    LEFT JOIN per_dir p ON p.order_number = n.order_number AND p.slot = n.slot AND p.dir = 'p'
    LEFT JOIN per_dir q ON q.order_number = n.order_number AND q.slot = n.slot AND q.dir = 'n'
),
a AS (
    SELECT raw.* EXCLUDE (raw_action),
           CAST(CASE WHEN min(raw_action) OVER (PARTITION BY order_number, "group") = 3
                      AND max(raw_action) OVER (PARTITION BY order_number, "group") = 3
                     THEN 4 ELSE raw_action END AS INTEGER) AS action,
           coalesce(maker, '') || '-' || coalesce(serial, '') || '-' || coalesce(right(year, 2), '') AS label,
           CASE WHEN "group" = 'axis' THEN CAST(r_rim AS VARCHAR) || '-' || CAST(l_rim AS VARCHAR) ELSE year END AS measure
    FROM raw
)
SELECT order_number, visit_no, repair_date_iso, (SELECT min(value) FROM code_dictionary d WHERE d.block = 'repair_type' AND (CASE WHEN d.key IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(d.key, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = (CASE WHEN a.repair_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(a.repair_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)) AS repair_type_name,
       coalesce((SELECT min(factory_name) FROM factories f WHERE (CASE WHEN f.factory_code IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(f.factory_code, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = (CASE WHEN a.factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(a.factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)), a.factory) AS factory_name, slot, serial, action, err
FROM a WHERE carriage_code = 49999999
