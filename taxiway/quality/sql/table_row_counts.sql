SELECT * FROM (VALUES
    ('categoria_migratoria', (SELECT count(*) FROM categoria_migratoria)),
    ('pasajero', (SELECT count(*) FROM pasajero)),
    ('ticket', (SELECT count(*) FROM ticket)),
    ('checkin', (SELECT count(*) FROM checkin)),
    ('aerolinea', (SELECT count(*) FROM aerolinea)),
    ('aeronave', (SELECT count(*) FROM aeronave)),
    ('vuelo', (SELECT count(*) FROM vuelo)),
    ('recurso', (SELECT count(*) FROM recursos)),
    ('incidencia', (SELECT count(*) FROM incidencias)),
    ('asignacion', (SELECT count(*) FROM asignaciones)),
    ('incidencia_afecta_recurso',
        (SELECT count(r.recurso_id) FROM incidencias, unnest(afecta_recursos) items(r))),
    ('incidencia_retrasa_vuelo',
        (SELECT count(f.vuelo_id) FROM incidencias, unnest(retrasa_vuelos) items(f)))
) counts(tabla, filas)
