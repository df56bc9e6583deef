-- Change code of every slot of every visit (DuckDB), written straight from the definition:
-- visits numbered per carriage by date (NULL first) and load number; each slot compared
-- with the same group's serials of the previous / next visit (own serials at the ends).
WITH v AS (
    SELECT *,
           row_number() OVER (PARTITION BY carriage_code
                              ORDER BY repair_date_iso ASC NULLS FIRST, order_number) AS visit_no,
           count(*) OVER (PARTITION BY carriage_code) AS n_visits
    FROM repair_visits
),
slots(slot, grp) AS (
    VALUES ('axis11', 'axis'), ('axis12', 'axis'), ('axis21', 'axis'), ('axis22', 'axis'),
           ('r_frame1', 'frame'), ('l_frame1', 'frame'), ('r_frame2', 'frame'), ('l_frame2', 'frame'),
           ('beam1', 'beam'), ('beam2', 'beam')
),
l AS (
    SELECT v.order_number, v.carriage_code, v.visit_no, v.n_visits, s.slot, s.grp,
           CASE s.slot WHEN 'axis11' THEN axis11 WHEN 'axis12' THEN axis12
                       WHEN 'axis21' THEN axis21 WHEN 'axis22' THEN axis22
                       WHEN 'r_frame1' THEN r_frame1 WHEN 'l_frame1' THEN l_frame1
                       WHEN 'r_frame2' THEN r_frame2 WHEN 'l_frame2' THEN l_frame2
                       WHEN 'beam1' THEN beam1 WHEN 'beam2' THEN beam2 END AS serial
    FROM v CROSS JOIN slots s
),
c AS (
    SELECT l.*,
           CASE WHEN l.serial IS NULL OR NOT regexp_matches(l.serial, '[0-9]') THEN -1
                WHEN EXISTS (SELECT 1 FROM l p
                             WHERE p.carriage_code = l.carriage_code AND p.grp = l.grp
                               AND p.visit_no = CASE WHEN l.visit_no = 1 THEN 1 ELSE l.visit_no - 1 END
                               AND p.serial = l.serial) THEN 0
                ELSE 1 END
         + CASE WHEN l.serial IS NULL OR NOT regexp_matches(l.serial, '[0-9]') THEN -1
                WHEN EXISTS (SELECT 1 FROM l q
                             WHERE q.carriage_code = l.carriage_code AND q.grp = l.grp
                               AND q.visit_no = CASE WHEN l.visit_no = l.n_visits THEN l.visit_no
                                                     ELSE l.visit_no + 1 END
                               AND q.serial = l.serial) THEN 0
                ELSE 2 END AS raw_action
    FROM l
)
SELECT order_number, carriage_code, CAST(visit_no AS INTEGER) AS visit_no, slot, serial,
       CAST(CASE WHEN min(raw_action) OVER (PARTITION BY order_number, grp) = 3
                  AND max(raw_action) OVER (PARTITION BY order_number, grp) = 3
                 THEN 4 ELSE raw_action END AS INTEGER) AS action
FROM c
