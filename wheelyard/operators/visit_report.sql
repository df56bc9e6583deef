-- Every visit of a shown carriage for the visit export, as of 2025-07-01 (DuckDB)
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
),
codes AS (SELECT order_number, max(CASE WHEN slot = 'axis11' THEN action END) AS axis11_action, max(CASE WHEN slot = 'axis12' THEN action END) AS axis12_action, max(CASE WHEN slot = 'axis21' THEN action END) AS axis21_action, max(CASE WHEN slot = 'axis22' THEN action END) AS axis22_action, max(CASE WHEN slot = 'r_frame1' THEN action END) AS r_frame1_action, max(CASE WHEN slot = 'l_frame1' THEN action END) AS l_frame1_action, max(CASE WHEN slot = 'r_frame2' THEN action END) AS r_frame2_action, max(CASE WHEN slot = 'l_frame2' THEN action END) AS l_frame2_action, max(CASE WHEN slot = 'beam1' THEN action END) AS beam1_action, max(CASE WHEN slot = 'beam2' THEN action END) AS beam2_action, max(CASE WHEN slot = 'axis11' THEN err END) AS axis11_err, max(CASE WHEN slot = 'axis12' THEN err END) AS axis12_err, max(CASE WHEN slot = 'axis21' THEN err END) AS axis21_err, max(CASE WHEN slot = 'axis22' THEN err END) AS axis22_err, max(CASE WHEN slot = 'r_frame1' THEN err END) AS r_frame1_err, max(CASE WHEN slot = 'l_frame1' THEN err END) AS l_frame1_err, max(CASE WHEN slot = 'r_frame2' THEN err END) AS r_frame2_err, max(CASE WHEN slot = 'l_frame2' THEN err END) AS l_frame2_err, max(CASE WHEN slot = 'beam1' THEN err END) AS beam1_err, max(CASE WHEN slot = 'beam2' THEN err END) AS beam2_err FROM a GROUP BY order_number),
mx AS (
    SELECT carriage_code,
           max(CASE WHEN (CASE WHEN repair_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(repair_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) IN (1, 2) AND repair_date_iso < DATE '2025-05-01' THEN visit_no END) AS m1,
           max(CASE WHEN (CASE WHEN repair_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(repair_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) IN (1, 2) THEN visit_no END) AS m2,
           max(visit_no) AS m3
    FROM v GROUP BY carriage_code
),
am AS (
    SELECT carriage_code, m1,
           CASE WHEN m2 = m1 AND m3 <> m2 THEN m3 - m1 WHEN m2 <> m1 THEN m2 - m1 - 1 END AS amt
    FROM mx WHERE m1 IS NOT NULL
),
marks AS (SELECT carriage_code, m1, amt FROM am WHERE amt IS NOT NULL AND amt NOT IN (0, 1, 2)),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY carriage_code) AS BIGINT) AS rank
    FROM carriages WHERE is_ignored = 0
)
SELECT v.repair_date_iso, CASE WHEN v.visit_no = v.n_visits THEN '*' END AS last_visit, v.visit_no,
       CAST(CASE WHEN v.visit_no BETWEEN m.m1 AND m.m1 + m.amt THEN m.amt END AS INTEGER) AS repair_seq,
       r.rank, v.carriage_code, r.type, r.owner, r.decommission, r.factory AS builder_site, r.release_date,
       r.model, r.caliber, r.capacity,
       (SELECT min(value) FROM code_dictionary d WHERE d.block = 'repair_type' AND (CASE WHEN d.key IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(d.key, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = (CASE WHEN v.repair_type IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(v.repair_type, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)) AS repair_type_name, coalesce((SELECT min(factory_name) FROM factories f WHERE (CASE WHEN f.factory_code IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(f.factory_code, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END) = (CASE WHEN v.factory IS NULL THEN NULL ELSE coalesce(try_cast(nullif(regexp_extract(v.factory, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) END)), v.factory) AS factory_name,
       v.axis11, coalesce(CAST(v.r_rim11 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_rim11 AS VARCHAR), '') AS rim11, CASE WHEN v.r_rim11 < v.l_rim11 THEN v.r_rim11 ELSE v.l_rim11 END AS min_rim11, CASE WHEN coalesce(CAST(v.r_ridge11 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_ridge11 AS VARCHAR), '') = '-' THEN '' ELSE coalesce(CAST(v.r_ridge11 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_ridge11 AS VARCHAR), '') END AS ridge11, CASE WHEN v.r_ridge11 < v.l_ridge11 THEN v.r_ridge11 ELSE v.l_ridge11 END AS min_ridge11, v.axis12, coalesce(CAST(v.r_rim12 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_rim12 AS VARCHAR), '') AS rim12, CASE WHEN v.r_rim12 < v.l_rim12 THEN v.r_rim12 ELSE v.l_rim12 END AS min_rim12, CASE WHEN coalesce(CAST(v.r_ridge12 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_ridge12 AS VARCHAR), '') = '-' THEN '' ELSE coalesce(CAST(v.r_ridge12 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_ridge12 AS VARCHAR), '') END AS ridge12, CASE WHEN v.r_ridge12 < v.l_ridge12 THEN v.r_ridge12 ELSE v.l_ridge12 END AS min_ridge12, v.axis21, coalesce(CAST(v.r_rim21 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_rim21 AS VARCHAR), '') AS rim21, CASE WHEN v.r_rim21 < v.l_rim21 THEN v.r_rim21 ELSE v.l_rim21 END AS min_rim21, CASE WHEN coalesce(CAST(v.r_ridge21 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_ridge21 AS VARCHAR), '') = '-' THEN '' ELSE coalesce(CAST(v.r_ridge21 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_ridge21 AS VARCHAR), '') END AS ridge21, CASE WHEN v.r_ridge21 < v.l_ridge21 THEN v.r_ridge21 ELSE v.l_ridge21 END AS min_ridge21, v.axis22, coalesce(CAST(v.r_rim22 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_rim22 AS VARCHAR), '') AS rim22, CASE WHEN v.r_rim22 < v.l_rim22 THEN v.r_rim22 ELSE v.l_rim22 END AS min_rim22, CASE WHEN coalesce(CAST(v.r_ridge22 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_ridge22 AS VARCHAR), '') = '-' THEN '' ELSE coalesce(CAST(v.r_ridge22 AS VARCHAR), '') || '-' || coalesce(CAST(v.l_ridge22 AS VARCHAR), '') END AS ridge22, CASE WHEN v.r_ridge22 < v.l_ridge22 THEN v.r_ridge22 ELSE v.l_ridge22 END AS min_ridge22, v.r_frame1, v.r_frame1_year, v.l_frame1, v.l_frame1_year, v.r_frame2, v.r_frame2_year, v.l_frame2, v.l_frame2_year, v.beam1, v.beam1_year, v.beam2, v.beam2_year, c.axis11_action, c.axis12_action, c.axis21_action, c.axis22_action, c.r_frame1_action, c.l_frame1_action, c.r_frame2_action, c.l_frame2_action, c.beam1_action, c.beam2_action, c.axis11_err, c.axis12_err, c.axis21_err, c.axis22_err, c.r_frame1_err, c.l_frame1_err, c.r_frame2_err, c.l_frame2_err, c.beam1_err, c.beam2_err
FROM v JOIN ranked r ON r.carriage_code = v.carriage_code
LEFT JOIN marks m ON m.carriage_code = v.carriage_code
JOIN codes c ON c.order_number = v.order_number
