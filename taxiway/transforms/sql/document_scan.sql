-- uses: json_lines
SELECT archivo, linea, doc IS NOT NULL AS legible, (doc ->> 'id')::BIGINT AS id,
    doc ->> 'gravedad' AS gravedad, doc ->> 'descripcion' AS descripcion,
    doc ->> 'tipo_incidencia' AS tipo_incidencia, doc ->> 'fecha_reporte' AS fecha_reporte,
    doc ->> 'fecha_cierre' AS fecha_cierre, recursos, vuelos
FROM json_lines WHERE tabla = 'incidencias'
