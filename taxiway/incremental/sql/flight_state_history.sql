-- uses: snapshots
WITH runs AS (
    SELECT id, estado, placa_aeronave, hora_programada, island, min(fecha_snapshot) AS valido_desde,
        max(step) + 1 AS step
    FROM (
        SELECT *, step - row_number() OVER (
            PARTITION BY id, estado, placa_aeronave, hora_programada ORDER BY step) AS island
        FROM snapshots
    ) GROUP BY 1, 2, 3, 4, 5
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY valido_desde))::INT AS version, estado,
    placa_aeronave, hora_programada, valido_desde, fecha_snapshot AS valido_hasta
FROM runs LEFT JOIN (SELECT DISTINCT step, fecha_snapshot FROM snapshots) USING (step)
