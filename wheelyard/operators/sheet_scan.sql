-- Latest delivery of every sheet file, one row per file row. (DuckDB)
WITH latest AS (SELECT source_file, max(file_mtime) AS m FROM sheet_cells GROUP BY source_file),
k AS (SELECT c.* FROM sheet_cells c JOIN latest l ON l.source_file = c.source_file AND c.file_mtime = l.m),
r AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, id
                                 ORDER BY a DESC NULLS LAST, b DESC NULLS LAST, c DESC NULLS LAST,
                                          d DESC NULLS LAST, e DESC NULLS LAST) AS rk
    FROM k
)
SELECT source_file, id, a, b, c, d, e, file_mtime FROM r WHERE rk = 1
