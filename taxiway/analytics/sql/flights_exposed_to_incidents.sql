-- uses: hits, active
SELECT id_vuelo, recurso_id AS id_recurso, count(*) AS incidencias,
    sum(weight)::BIGINT AS severidad_ponderada,
    count(*) FILTER (list_contains(flight_ids, id_vuelo)) AS declaradas
FROM (SELECT DISTINCT * FROM asignaciones) JOIN active ON vuelo_id = id_vuelo
JOIN hits USING (recurso_id)
WHERE reported <= hora_programada AND coalesce(closed > hora_programada, true)
GROUP BY 1, 2
