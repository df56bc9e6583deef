-- Near-miss score of every slot of every visit (DuckDB).  For the previous and the next
-- visit (own visit at the ends) separately: 0 when the serial is found exactly among the
-- group's serials, else the number of serials with a digit that look like a typing error.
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
n AS (
    SELECT l.*,
           regexp_matches(coalesce(serial, ''), '[0-9]') AS filled,
           coalesce(nullif(ltrim(regexp_replace(coalesce(serial, ''), '[^0-9]', '', 'g'), '0'), ''), '0') AS d
    FROM l
),
pairs AS (
    SELECT x.order_number, x.slot, 'p' AS dir, x.serial AS xs, x.d AS a, m.serial AS ys, m.d AS b, m.filled AS yf
    FROM n x JOIN n m
      ON m.carriage_code = x.carriage_code AND m.grp = x.grp AND m.serial IS NOT NULL
     AND m.visit_no = CASE WHEN x.visit_no = 1 THEN 1 ELSE x.visit_no - 1 END
    UNION ALL
    SELECT x.order_number, x.slot, 'n' AS dir, x.serial, x.d, m.serial, m.d, m.filled
    FROM n x JOIN n m
      ON m.carriage_code = x.carriage_code AND m.grp = x.grp AND m.serial IS NOT NULL
     AND m.visit_no = CASE WHEN x.visit_no = x.n_visits THEN x.visit_no ELSE x.visit_no + 1 END
),
judged AS (
    SELECT *,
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
),
per_dir AS (
    SELECT order_number, slot, dir,
           CASE WHEN bool_or(ys = xs) THEN 0 ELSE sum(CASE WHEN yf AND is_near THEN 1 ELSE 0 END) END AS e
    FROM judged GROUP BY order_number, slot, dir
)
SELECT n.order_number, n.slot, n.serial,
       CAST(CASE WHEN NOT n.filled THEN 0
                 ELSE coalesce((SELECT sum(e) FROM per_dir d WHERE d.order_number = n.order_number AND d.slot = n.slot), 0)
            END AS INTEGER) AS err
FROM n
