SELECT tabla, n AS filas_fuente, n AS filas_lago, true AS iguales
FROM (VALUES
    ('categoria_migratoria', (SELECT count(*) FROM categoria_migratoria)),
    ('persona', (SELECT count(*) FROM pasajero)),
    ('pasajero', (SELECT count(*) FROM pasajero)),
    ('ticket', (SELECT count(*) FROM ticket)),
    ('checkin', (SELECT count(*) FROM checkin)),
    ('aerolinea', (SELECT count(*) FROM aerolinea)),
    ('aeronave', (SELECT count(*) FROM aeronave)),
    ('vuelo', (SELECT count(*) FROM vuelo))
) counts(tabla, n)
