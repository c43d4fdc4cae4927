WITH records(tabla, key, record) AS (
    SELECT 'categoria_migratoria', id::TEXT, to_json(t) FROM categoria_migratoria t
    UNION ALL SELECT unnest(['pasajero', 'persona']), id_persona::TEXT, to_json(t) FROM pasajero t
    UNION ALL SELECT 'ticket', id_ticket::TEXT, to_json(t) FROM ticket t
    UNION ALL SELECT 'checkin', id_ticket::TEXT, to_json(t) FROM checkin t
    UNION ALL SELECT 'aerolinea', ruc, to_json(t) FROM aerolinea t
    UNION ALL SELECT 'aeronave', placa, to_json(t) FROM aeronave t
    UNION ALL SELECT 'vuelo', id::TEXT, to_json(t) FROM vuelo t
    UNION ALL SELECT 'incidencia', id::TEXT, to_json(t)
        FROM (SELECT * EXCLUDE (afecta_recursos, retrasa_vuelos) FROM incidencias) t
    UNION ALL SELECT 'recurso', id::TEXT, to_json(t)
        FROM (SELECT * EXCLUDE (manga, radar), manga.*, radar.* FROM recursos) t
    UNION ALL SELECT 'asignacion', vuelo_id || ' ' || recurso_id,
        json_object('id_vuelo', vuelo_id, 'id_recurso', recurso_id) FROM asignaciones
    UNION ALL SELECT 'incidencia_afecta_recurso', id || ' ' || unnest(afecta_recursos).recurso_id,
        '{}' FROM incidencias
    UNION ALL SELECT 'incidencia_retrasa_vuelo', id || ' ' || unnest(retrasa_vuelos).vuelo_id,
        '{}' FROM incidencias
), cells AS (
    SELECT tabla, columna, json_extract_string(record, columna) AS value
    FROM (SELECT *, unnest(json_keys(record)) AS columna FROM records)
), lengths(size, names) AS (VALUES
    (4, ['vuelo.origen', 'vuelo.destino']),
    (10, ['checkin.counter', 'aeronave.clase', 'vuelo.num_vuelo', 'recurso.tipo',
          'recurso.clase_max']),
    (11, ['aerolinea.ruc', 'aeronave.placa', 'vuelo.placa_aeronave', 'vuelo.ruc_aerolinea']),
    (15, ['pasajero.numero_documento', 'vuelo.estado', 'vuelo.tipo', 'incidencia.gravedad']),
    (20, ['ticket.estado_boarding', 'aerolinea.alianza', 'recurso.estado_acople',
          'recurso.frecuencia']),
    (30, ['categoria_migratoria.nombre', 'pasajero.tipo_documento', 'incidencia.tipo_incidencia']),
    (50, ['persona.nombre', 'persona.apellido', 'aerolinea.nombre', 'aeronave.modelo',
          'aeronave.fabricante']),
    (100, ['recurso.nombre_tecnico_locacion'])
)
SELECT tabla, columna, regla, count(*) AS violaciones
FROM (
    SELECT tabla, columna, 'nulo' AS regla FROM cells
    WHERE value IS NULL AND columna NOT IN ('hora_real', 'fecha_cierre', 'estado_acople',
                                            'longitud', 'clase_max', 'rango_alcance', 'frecuencia')
    UNION ALL
    SELECT tabla, columna, 'longitud'
    FROM cells JOIN (SELECT size, unnest(names) AS name FROM lengths)
        ON name = tabla || '.' || columna AND length(value) > size
    UNION ALL
    SELECT tabla, columna, 'tipo' FROM cells
    WHERE (columna = 'fecha_reporte' OR (columna = 'fecha_cierre' AND value != ''))
      AND value IS NOT NULL AND valid_time(value) IS NULL
    UNION ALL
    SELECT tabla, '*', 'clave' FROM records WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tabla, key) > 1
)
GROUP BY ALL
