-- uses: snapshot_cells
WITH compared AS (
    SELECT coalesce(a.id, b.id) AS id, coalesce(b.step, a.step + 1) AS step,
        CASE WHEN a.id IS NULL THEN 'alta' WHEN b.id IS NULL THEN 'baja' ELSE 'cambio' END
            AS operacion,
        string_agg(a.name, ',' ORDER BY a.name)
            FILTER (a.name = b.name AND a.value IS DISTINCT FROM b.value) AS columnas,
        max(a.value) FILTER (a.name = 'estado') AS estado_anterior,
        max(b.value) FILTER (b.name = 'estado') AS estado_nuevo
    FROM snapshot_cells a
    FULL JOIN snapshot_cells b ON a.id = b.id AND a.step + 1 = b.step AND a.name = b.name
    GROUP BY 1, 2, 3
)
SELECT id, fecha_snapshot, operacion, columnas, estado_anterior, estado_nuevo
FROM compared JOIN (SELECT DISTINCT step, fecha_snapshot FROM snapshots) USING (step)
WHERE operacion != 'cambio' OR columnas IS NOT NULL
