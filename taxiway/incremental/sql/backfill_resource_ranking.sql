-- uses: hits
WITH weeks AS (
    SELECT day::DATE AS fecha, recurso_id, count(*) AS incidencias_total,
        sum(weight)::BIGINT AS severidad_ponderada,
        count(*) FILTER (coalesce(epoch(closed) > epoch(day), true)) AS incidencias_abiertas
    FROM generate_series(TIMESTAMP '2026-03-08', TIMESTAMP '2026-04-25', INTERVAL 1 DAY) days(day)
    JOIN hits ON epoch(reported) > epoch(day) - 7 * 86400 AND epoch(reported) <= epoch(day)
    WHERE recurso_id IN (SELECT id FROM recursos)
    GROUP BY 1, 2
)
SELECT fecha,
    (row_number() OVER (
        PARTITION BY fecha ORDER BY severidad_ponderada DESC, incidencias_total DESC, recurso_id
    ))::INT AS posicion,
    * EXCLUDE fecha
FROM weeks QUALIFY posicion <= 10
