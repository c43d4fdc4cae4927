-- uses: hits
SELECT recurso_id, tipo, nombre_tecnico_locacion, count(*) AS incidencias_total,
    sum(weight)::BIGINT AS severidad_ponderada,
    count(*) FILTER (weight = 4) AS incidencias_criticas,
    count(*) - count(closed) AS incidencias_abiertas,
    round((100 * incidencias_abiertas / count(*))::DECIMAL(28, 9), 2)::DOUBLE AS pct_abiertas,
    round((avg(epoch(closed) - epoch(reported)) / 60)::DECIMAL(28, 9), 1)::DOUBLE
        AS tpr_minutos_promedio
FROM hits JOIN (SELECT DISTINCT * RENAME (id AS recurso_id) FROM recursos) USING (recurso_id)
WHERE reported > TIMESTAMPTZ '2026-04-18 00:00:00Z'
GROUP BY 1, 2, 3
ORDER BY 5 DESC, 4 DESC, 1
LIMIT 10
