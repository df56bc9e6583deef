-- Every register row as key/value rows, values as text. (DuckDB)
WITH kv AS (
    SELECT carriage_code, 1 AS ordinal, 'carriage_code' AS key, coalesce(CAST(carriage_code AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 2 AS ordinal, 'type' AS key, coalesce(CAST(type AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 3 AS ordinal, 'owner' AS key, coalesce(CAST(owner AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 4 AS ordinal, 'decommission' AS key, coalesce(CAST(decommission AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 5 AS ordinal, 'factory' AS key, coalesce(CAST(factory AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 6 AS ordinal, 'release_date' AS key, coalesce(CAST(release_date AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 7 AS ordinal, 'model' AS key, coalesce(CAST(model AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 8 AS ordinal, 'caliber' AS key, coalesce(CAST(caliber AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 9 AS ordinal, 'capacity' AS key, coalesce(CAST(capacity AS VARCHAR), '') AS value FROM carriages
    UNION ALL SELECT carriage_code, 10 AS ordinal, 'is_ignored' AS key, coalesce(CAST(is_ignored AS VARCHAR), '') AS value FROM carriages
)
SELECT carriage_code, CAST(ordinal AS INTEGER) AS ordinal, key, value FROM kv
