SELECT 'categoria_migratoria' AS tabla, count(*) AS filas, count(DISTINCT id) AS claves
    FROM categoria_migratoria
UNION ALL SELECT 'pasajero', count(*), count(DISTINCT id_persona) FROM pasajero
UNION ALL SELECT 'ticket', count(*), count(DISTINCT id_ticket) FROM ticket
UNION ALL SELECT 'checkin', count(*), count(DISTINCT id_ticket) FROM checkin
UNION ALL SELECT 'aerolinea', count(*), count(DISTINCT ruc) FROM aerolinea
UNION ALL SELECT 'aeronave', count(*), count(DISTINCT placa) FROM aeronave
UNION ALL SELECT 'vuelo', count(*), count(DISTINCT id) FROM vuelo_lake
    WHERE fecha_snapshot = (SELECT max(fecha_snapshot) FROM vuelo_lake)
UNION ALL SELECT 'recurso', count(*), count(DISTINCT id) FROM recursos
UNION ALL SELECT 'incidencia', count(*), count(DISTINCT id) FROM incidencias
UNION ALL SELECT 'asignacion', count(*), count(DISTINCT vuelo_id) FROM asignaciones
UNION ALL SELECT 'incidencia_afecta_recurso', count(*), count(DISTINCT id)
    FROM incidencias, unnest(afecta_recursos) items(r) WHERE r.recurso_id IS NOT NULL
UNION ALL SELECT 'incidencia_retrasa_vuelo', count(*), count(DISTINCT id)
    FROM incidencias, unnest(retrasa_vuelos) items(f) WHERE f.vuelo_id IS NOT NULL
