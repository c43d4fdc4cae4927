-- uses: incidents, json_lines
WITH delivered AS (
    SELECT DISTINCT ON (id) (doc ->> 'id')::BIGINT AS id, doc ->> 'gravedad' AS gravedad,
        doc ->> 'tipo_incidencia' AS tipo_incidencia, doc ->> 'fecha_reporte' AS reported,
        doc ->> 'fecha_cierre' AS closed, recursos, vuelos
    FROM json_lines WHERE tabla = 'incidencias' AND motivo IS NULL
    ORDER BY id, fecha_entrega DESC, archivo DESC, linea DESC
)
SELECT id, 'base' AS procedencia, gravedad, tipo_incidencia, reported AS fecha_reporte,
    closed AS fecha_cierre, resource_ids AS recursos, flight_ids AS vuelos
FROM incidents ANTI JOIN delivered USING (id)
UNION ALL
SELECT id, if(id IN (SELECT id FROM incidents), 'reemplazado', 'nuevo'), gravedad, tipo_incidencia,
    valid_time(reported), valid_time(closed), coalesce(list_sort(list_distinct(recursos)), []),
    coalesce(list_sort(list_distinct(vuelos)), [])
FROM delivered
