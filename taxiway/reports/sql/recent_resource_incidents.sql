-- uses: hits
SELECT DISTINCT recurso_id, hits.id AS id_incidencia, tipo_incidencia, weight::INT AS peso,
    reported AS fecha_reporte, (epoch(closed) - epoch(reported)) / 60 AS minutos_reparacion,
    nombre_tecnico_locacion
FROM hits JOIN recursos ON recursos.id = recurso_id
WHERE reported > TIMESTAMPTZ '2026-04-18 00:00:00Z'
