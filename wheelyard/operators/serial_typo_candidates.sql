-- Suspected mistyped serials with the neighbour-visit serial they probably should be. (DuckDB)
WITH v AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY carriage_code
                                   ORDER BY repair_date_iso ASC NULLS FIRST, order_number) AS INTEGER) AS visit_no,
           count(*) OVER (PARTITION BY carriage_code) AS n_visits
    FROM repair_visits
),
l AS (
    SELECT order_number, carriage_code, visit_no, 'axis' AS "group", 'axis11' AS slot, 1 AS num, axis11 AS serial, axis_manufacturer11 AS maker, axis_year11 AS year, r_rim11 AS r_rim, l_rim11 AS l_rim, r_ridge11 AS r_ridge, l_ridge11 AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'axis' AS "group", 'axis12' AS slot, 2 AS num, axis12 AS serial, axis_manufacturer12 AS maker, axis_year12 AS year, r_rim12 AS r_rim, l_rim12 AS l_rim, r_ridge12 AS r_ridge, l_ridge12 AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'axis' AS "group", 'axis21' AS slot, 3 AS num, axis21 AS serial, axis_manufacturer21 AS maker, axis_year21 AS year, r_rim21 AS r_rim, l_rim21 AS l_rim, r_ridge21 AS r_ridge, l_ridge21 AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'axis' AS "group", 'axis22' AS slot, 4 AS num, axis22 AS serial, axis_manufacturer22 AS maker, axis_year22 AS year, r_rim22 AS r_rim, l_rim22 AS l_rim, r_ridge22 AS r_ridge, l_ridge22 AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'frame' AS "group", 'r_frame1' AS slot, 2 AS num, r_frame1 AS serial, right_frame1_manufacturer AS maker, r_frame1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'frame' AS "group", 'l_frame1' AS slot, 1 AS num, l_frame1 AS serial, left_frame1_manufacturer AS maker, l_frame1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'frame' AS "group", 'r_frame2' AS slot, 4 AS num, r_frame2 AS serial, right_frame2_manufacturer AS maker, r_frame2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'frame' AS "group", 'l_frame2' AS slot, 3 AS num, l_frame2 AS serial, left_frame2_manufacturer AS maker, l_frame2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'beam' AS "group", 'beam1' AS slot, 1 AS num, beam1 AS serial, beam1_manufacturer AS maker, beam1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
    UNION ALL SELECT order_number, carriage_code, visit_no, 'beam' AS "group", 'beam2' AS slot, 2 AS num, beam2 AS serial, beam2_manufacturer AS maker, beam2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM v
),
n AS (
    SELECT l.*, regexp_matches(coalesce(serial, ''), '[0-9]') AS filled,
           coalesce(nullif(ltrim(regexp_replace(coalesce(serial, ''), '[^0-9]', '', 'g'), '0'), ''), '0') AS d
    FROM l
),
pairs AS (
    SELECT x.order_number, x.slot, x.serial, m.order_number AS neighbour_order_number, m.slot AS neighbour_slot,
           m.serial AS neighbour_serial, 'prev' AS direction, x.filled AS xf, m.filled AS yf, x.d AS a, m.d AS b
    FROM n x JOIN n m ON m.carriage_code = x.carriage_code AND m."group" = x."group"
                     AND m.visit_no = x.visit_no - 1 AND m.serial IS NOT NULL
    UNION ALL
    SELECT x.order_number, x.slot, x.serial, m.order_number, m.slot, m.serial, 'next', x.filled, m.filled, x.d, m.d
    FROM n x JOIN n m ON m.carriage_code = x.carriage_code AND m."group" = x."group"
                     AND m.visit_no = x.visit_no + 1 AND m.serial IS NOT NULL
),
j AS (
    SELECT *, bool_or(neighbour_serial = serial) OVER (PARTITION BY order_number, slot, direction) AS found,
           a <> b AND CASE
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
)
SELECT order_number, slot, serial, neighbour_order_number, neighbour_slot, neighbour_serial, direction
FROM j WHERE xf AND yf AND NOT found AND is_near
