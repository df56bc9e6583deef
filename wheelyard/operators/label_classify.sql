-- Sheet rows tagged with every mapping key whose pattern matches. (DuckDB)
SELECT c.source_file, c.id, c.a, m.key
FROM sheet_cells c LEFT JOIN mapping_rules m ON coalesce(regexp_matches(c.a, m.initial), false)
