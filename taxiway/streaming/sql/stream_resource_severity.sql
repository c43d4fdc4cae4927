-- uses: hits
SELECT recurso_id, (reported AT TIME ZONE 'UTC')::DATE - age::INT AS inicio,
    count(*) AS incidencias, sum(weight)::BIGINT AS severidad_ponderada,
    count(*) FILTER (weight = 4) AS criticas
FROM hits, range(7) ages(age)
WHERE reported IS NOT NULL
GROUP BY ALL
