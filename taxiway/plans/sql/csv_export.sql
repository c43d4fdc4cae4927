SELECT DISTINCT id, array_to_string([
    if(regexp_matches(v, '[,"\r\n]'), '"' || replace(v, '"', '""') || '"', coalesce(v, ''))
    FOR v IN [id::TEXT, gravedad, descripcion, tipo_incidencia, fecha_reporte, fecha_cierre]
], ',') AS registro
FROM incidencias
