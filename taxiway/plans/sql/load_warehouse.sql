-- uses: csv_lines, json_lines
WITH documents AS (
    SELECT *, doc ->> 'fecha_reporte' AS reported, doc ->> 'fecha_cierre' AS closed,
        motivo IS NULL AND (tabla != 'incidencias' OR (
            valid_time(reported) IS NOT NULL
            AND (coalesce(closed, '') = '' OR valid_time(closed) IS NOT NULL)
            AND length(doc ->> 'gravedad') <= 15 AND length(doc ->> 'tipo_incidencia') <= 30
        )) AND (tabla != 'recursos' OR (
            length(doc ->> 'nombre_tecnico_locacion') > 100 OR length(doc ->> 'tipo') > 10
            OR length(doc ->> '$.manga.estado_acople') > 20
            OR length(doc ->> '$.manga.clase_max') > 10
            OR length(doc ->> '$.radar.frecuencia') > 20
            OR abs(try_cast(doc ->> '$.manga.longitud' AS DOUBLE)) >= 9999.995
        ) IS NOT TRUE) AS good,
        if(tabla = 'asignaciones', [doc ->> 'vuelo_id', doc ->> 'recurso_id'], [doc ->> 'id'])
            AS key
    FROM json_lines
), lines AS (
    SELECT tabla, good, recursos, vuelos,
        row_number() OVER (PARTITION BY tabla, good, key ORDER BY fecha_entrega, archivo, linea)
            AS nth
    FROM documents
    UNION ALL BY NAME SELECT tabla, motivo IS NULL AS good, nth FROM csv_lines
), loaded AS (FROM lines WHERE tabla = 'incidencias' AND good AND nth = 1)
SELECT target AS tabla, count(*) FILTER (good AND nth = 1) AS filas,
    count(*) FILTER (good AND nth > 1) AS duplicadas, count(*) FILTER (NOT good) AS rechazadas
FROM (VALUES
    ('ms1.ticket', 'ticket'), ('ms1.checkin', 'checkin'), ('ms1.equipaje', 'equipaje'),
    ('ms2.empleado', 'empleado'), ('ms2.tripulacion', 'tripulacion'),
    ('ms2.operativo_tierra', 'operativo_tierra'), ('ms2.opera_tripulacion', 'opera_tripulacion'),
    ('ms3.recurso', 'recursos'), ('ms3.incidencia', 'incidencias'),
    ('ms3.asignacion', 'asignaciones')
) names(target, source) LEFT JOIN lines ON lines.tabla = source
GROUP BY 1
UNION ALL
SELECT 'ms3.incidencia_afecta_recurso', coalesce(sum(list_unique(recursos)), 0)::BIGINT, 0, 0
FROM loaded
UNION ALL
SELECT 'ms3.incidencia_retrasa_vuelo', coalesce(sum(list_unique(vuelos)), 0)::BIGINT, 0, 0
FROM loaded
