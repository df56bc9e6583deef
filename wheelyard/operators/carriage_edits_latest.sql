-- Latest edited value of each field per carriage. (DuckDB)
WITH e AS (
    SELECT DISTINCT * FROM carriage_edits WHERE field IN ('type', 'owner', 'decommission', 'factory', 'release_date', 'model', 'caliber', 'capacity', 'is_ignored')
),
w AS (
    SELECT *, row_number() OVER (PARTITION BY carriage_code, field
                                 ORDER BY edited_at DESC, value DESC NULLS LAST) AS rk
    FROM e
)
SELECT carriage_code,
       max(CASE WHEN field = 'type' AND rk = 1 THEN value END) AS type, max(CASE WHEN field = 'owner' AND rk = 1 THEN value END) AS owner, max(CASE WHEN field = 'decommission' AND rk = 1 THEN value END) AS decommission, max(CASE WHEN field = 'factory' AND rk = 1 THEN value END) AS factory, max(CASE WHEN field = 'release_date' AND rk = 1 THEN value END) AS release_date, max(CASE WHEN field = 'model' AND rk = 1 THEN value END) AS model, max(CASE WHEN field = 'caliber' AND rk = 1 THEN value END) AS caliber, max(CASE WHEN field = 'capacity' AND rk = 1 THEN value END) AS capacity, max(CASE WHEN field = 'is_ignored' AND rk = 1 THEN value END) AS is_ignored,
       count(*) AS edits, max(edited_at) AS last_edited_at
FROM w GROUP BY carriage_code
