-- uses: incidents
SELECT id, gravedad, tipo_incidencia, reported AS fecha_reporte, closed AS fecha_cierre,
    len(resource_ids) AS recursos, len(flight_ids) AS vuelos
FROM incidents
WHERE gravedad || descripcion || tipo_incidencia IS NOT NULL AND reported IS NOT NULL
