WITH sizes(tabla, n, characters) AS (
    SELECT 'categoria_migratoria', count(*), sum(length(nombre)) FROM categoria_migratoria
    UNION ALL SELECT 'persona', count(*), sum(length(nombre || apellido)) FROM pasajero
    UNION ALL SELECT 'pasajero', count(*), sum(length(tipo_documento || numero_documento))
        FROM pasajero
    UNION ALL SELECT 'ticket', count(*), sum(length(estado_boarding)) FROM ticket
    UNION ALL SELECT 'checkin', count(*), sum(length(counter)) FROM checkin
)
SELECT tabla, if(n > 0, 'raw/ms1/' || tabla || '/2026-04-25', NULL) AS ruta, n AS filas_leidas,
    n AS filas_escritas, coalesce(characters, 0)::BIGINT AS caracteres
FROM sizes
