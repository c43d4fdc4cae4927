-- uses: snapshot_cells
WITH source AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE id)::TEXT FROM vuelo)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE id)))
)
SELECT coalesce(s.id, l.id) AS id,
    CASE WHEN l.id IS NULL THEN 'solo_fuente' WHEN s.id IS NULL THEN 'solo_lago' ELSE 'distinto' END
        AS resultado,
    string_agg(s.name, ',' ORDER BY s.name) FILTER (s.name = l.name) AS columnas
FROM source s FULL JOIN (FROM snapshot_cells WHERE newest) l ON s.id = l.id AND s.name = l.name
WHERE s.value IS DISTINCT FROM l.value
GROUP BY 1, 2
