SELECT id, gravedad, replace(descripcion, ',', ';') AS descripcion, tipo_incidencia, fecha_reporte,
    nullif(fecha_cierre, '') AS fecha_cierre
FROM incidencias
