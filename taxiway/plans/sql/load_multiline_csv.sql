-- uses: incidents
SELECT id, gravedad, descripcion, tipo_incidencia, reported AS fecha_reporte, closed AS fecha_cierre
FROM incidents i
WHERE length(gravedad) BETWEEN 1 AND 15 AND descripcion != ''
  AND length(tipo_incidencia) BETWEEN 1 AND 30 AND reported IS NOT NULL
  AND (closed IS NOT NULL OR coalesce(i.fecha_cierre, '') = '')
