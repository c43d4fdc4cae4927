WITH uses(relacion, value, found) AS (
    SELECT 'pasajero.id_categoria', id_categoria::TEXT,
        id_categoria IN (SELECT id FROM categoria_migratoria) FROM pasajero
    UNION ALL SELECT 'ticket.id_persona', id_persona::TEXT,
        id_persona IN (SELECT id_persona FROM pasajero) FROM ticket
    UNION ALL SELECT 'ticket.id_vuelo', id_vuelo::TEXT,
        id_vuelo IN (SELECT id FROM vuelo) FROM ticket
    UNION ALL SELECT 'checkin.id_ticket', id_ticket::TEXT,
        id_ticket IN (SELECT id_ticket FROM ticket) FROM checkin
    UNION ALL SELECT 'vuelo.ruc_aerolinea', ruc_aerolinea,
        ruc_aerolinea IN (SELECT ruc FROM aerolinea) FROM vuelo
    UNION ALL SELECT 'vuelo.placa_aeronave', placa_aeronave,
        placa_aeronave IN (SELECT placa FROM aeronave) FROM vuelo
    UNION ALL SELECT 'asignaciones.vuelo_id', vuelo_id::TEXT,
        vuelo_id IN (SELECT id FROM vuelo) FROM asignaciones
    UNION ALL SELECT 'asignaciones.recurso_id', recurso_id::TEXT,
        recurso_id IN (SELECT id FROM recursos) FROM asignaciones
    UNION ALL SELECT 'incidencias.afecta_recursos', r.recurso_id::TEXT,
        r.recurso_id IN (SELECT id FROM recursos) FROM incidencias, unnest(afecta_recursos) items(r)
    UNION ALL SELECT 'incidencias.retrasa_vuelos', f.vuelo_id::TEXT,
        f.vuelo_id IN (SELECT id FROM vuelo) FROM incidencias, unnest(retrasa_vuelos) items(f)
)
SELECT relacion, padre, count(value) AS referencias, count(value) FILTER (NOT found) AS huerfanas,
    count(DISTINCT value) FILTER (NOT found) AS claves_huerfanas
FROM (VALUES
    ('pasajero.id_categoria', 'categoria_migratoria'), ('ticket.id_persona', 'pasajero'),
    ('ticket.id_vuelo', 'vuelo'), ('checkin.id_ticket', 'ticket'),
    ('vuelo.ruc_aerolinea', 'aerolinea'), ('vuelo.placa_aeronave', 'aeronave'),
    ('asignaciones.vuelo_id', 'vuelo'), ('asignaciones.recurso_id', 'recursos'),
    ('incidencias.afecta_recursos', 'recursos'), ('incidencias.retrasa_vuelos', 'vuelo')
) relationships(relacion, padre) LEFT JOIN uses USING (relacion)
GROUP BY ALL
