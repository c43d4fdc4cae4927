-- uses: json_lines
SELECT flat.name AS tabla, count(linea) AS lineas, count(motivo) AS rechazadas,
    coalesce(sum(CASE flat.name
        WHEN 'incidencia_afecta_recurso' THEN list_count(recursos)
        WHEN 'incidencia_retrasa_vuelo' THEN list_count(vuelos)
        ELSE (linea IS NOT NULL)::INT
    END) FILTER (motivo IS NULL), 0)::BIGINT AS filas,
    coalesce(sum(len([p FOR p IN paths IF coalesce(json_extract_string(doc, '$.' || p), '') = '']))
        FILTER (doc IS NOT NULL AND motivo IS NULL), 0)::BIGINT AS campos_vacios
FROM (VALUES
    ('recurso', 'recursos', ['nombre_tecnico_locacion', 'tipo', 'manga.estado_acople',
        'manga.longitud', 'manga.clase_max', 'radar.rango_alcance', 'radar.frecuencia']),
    ('incidencia', 'incidencias',
        ['gravedad', 'descripcion', 'tipo_incidencia', 'fecha_reporte', 'fecha_cierre']),
    ('incidencia_afecta_recurso', 'incidencias', []),
    ('incidencia_retrasa_vuelo', 'incidencias', []),
    ('asignacion', 'asignaciones', [])
) flat(name, collection, paths) LEFT JOIN json_lines ON json_lines.tabla = collection
GROUP BY 1
