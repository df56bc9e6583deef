-- Where every labelled component was last seen and how often. (DuckDB)
WITH l AS (
    SELECT order_number, carriage_code, repair_date_iso, 'axis' AS "group", 'axis11' AS slot, 1 AS num, axis11 AS serial, axis_manufacturer11 AS maker, axis_year11 AS year, r_rim11 AS r_rim, l_rim11 AS l_rim, r_ridge11 AS r_ridge, l_ridge11 AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'axis' AS "group", 'axis12' AS slot, 2 AS num, axis12 AS serial, axis_manufacturer12 AS maker, axis_year12 AS year, r_rim12 AS r_rim, l_rim12 AS l_rim, r_ridge12 AS r_ridge, l_ridge12 AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'axis' AS "group", 'axis21' AS slot, 3 AS num, axis21 AS serial, axis_manufacturer21 AS maker, axis_year21 AS year, r_rim21 AS r_rim, l_rim21 AS l_rim, r_ridge21 AS r_ridge, l_ridge21 AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'axis' AS "group", 'axis22' AS slot, 4 AS num, axis22 AS serial, axis_manufacturer22 AS maker, axis_year22 AS year, r_rim22 AS r_rim, l_rim22 AS l_rim, r_ridge22 AS r_ridge, l_ridge22 AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'frame' AS "group", 'r_frame1' AS slot, 2 AS num, r_frame1 AS serial, right_frame1_manufacturer AS maker, r_frame1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'frame' AS "group", 'l_frame1' AS slot, 1 AS num, l_frame1 AS serial, left_frame1_manufacturer AS maker, l_frame1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'frame' AS "group", 'r_frame2' AS slot, 4 AS num, r_frame2 AS serial, right_frame2_manufacturer AS maker, r_frame2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'frame' AS "group", 'l_frame2' AS slot, 3 AS num, l_frame2 AS serial, left_frame2_manufacturer AS maker, l_frame2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'beam' AS "group", 'beam1' AS slot, 1 AS num, beam1 AS serial, beam1_manufacturer AS maker, beam1_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM repair_visits
    UNION ALL SELECT order_number, carriage_code, repair_date_iso, 'beam' AS "group", 'beam2' AS slot, 2 AS num, beam2 AS serial, beam2_manufacturer AS maker, beam2_year AS year, CAST(NULL AS INTEGER) AS r_rim, CAST(NULL AS INTEGER) AS l_rim, CAST(NULL AS INTEGER) AS r_ridge, CAST(NULL AS INTEGER) AS l_ridge FROM repair_visits
),
s AS (
    SELECT *, coalesce(maker, '') || '-' || coalesce(serial, '') || '-' || coalesce(right(year, 2), '') AS label FROM l
),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY "group", label
                              ORDER BY repair_date_iso DESC NULLS LAST, order_number DESC, carriage_code DESC, slot DESC) AS rk,
           count(*) OVER (PARTITION BY "group", label) AS sightings
    FROM s WHERE NOT starts_with(label, '--')
)
SELECT "group", label, carriage_code, order_number, repair_date_iso, slot, sightings FROM r WHERE rk = 1
