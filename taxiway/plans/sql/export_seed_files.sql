-- uses: good_csv, bags, roster
WITH delivered AS (
    SELECT tabla, try_cast(v[1] AS BIGINT) AS id FROM good_csv WHERE nth = 1
), passengers AS (
    FROM pasajero WHERE id_categoria IN (SELECT id FROM categoria_migratoria)
), flights AS (
    FROM vuelo
    WHERE placa_aeronave IN (SELECT placa FROM aeronave)
        AND ruc_aerolinea IN (SELECT ruc FROM aerolinea)
), tickets AS (
    FROM ticket
    WHERE id_vuelo IN (SELECT id FROM flights) AND id_persona IN (SELECT id_persona FROM passengers)
), staff AS (
    FROM delivered WHERE id IN (SELECT id FROM delivered WHERE tabla = 'empleado')
), resources AS (
    FROM recursos WHERE nombre_tecnico_locacion IS NOT NULL AND tipo IS NOT NULL
), incidents AS (
    SELECT DISTINCT * FROM incidencias
    WHERE gravedad || descripcion || tipo_incidencia || fecha_reporte IS NOT NULL
), listed AS (
    SELECT id, item.recurso_id AS member
    FROM (SELECT DISTINCT id, unnest(afecta_recursos) AS item FROM incidents)
    WHERE member IN (SELECT id FROM resources)
    UNION ALL
    SELECT id, item.vuelo_id AS member
    FROM (SELECT DISTINCT id, unnest(retrasa_vuelos) AS item FROM incidents)
    WHERE member IN (SELECT id FROM flights)
), candidates(tabla, exported, ids) AS (
    SELECT 'categoria_migratoria', true, [id] FROM categoria_migratoria
    UNION ALL SELECT 'persona', true, [id_persona] FROM pasajero
    UNION ALL SELECT 'pasajero', id_persona IN (SELECT id_persona FROM passengers),
        [id_persona, id_categoria] FROM pasajero
    UNION ALL SELECT 'ticket', id_ticket IN (SELECT id_ticket FROM tickets),
        [id_ticket, id_vuelo, id_persona] FROM ticket
    UNION ALL SELECT 'checkin', id_ticket IN (SELECT id_ticket FROM tickets), [id_ticket]
        FROM checkin
    UNION ALL SELECT 'equipaje',
        id_vuelo IN (SELECT id FROM flights) AND id_persona IN (SELECT id_persona FROM passengers),
        [id_persona, id_vuelo] FROM bags
    UNION ALL SELECT 'aerolinea', true, [] FROM aerolinea
    UNION ALL SELECT 'aeronave', true, [] FROM aeronave
    UNION ALL SELECT 'asiento', true, [] FROM (SELECT unnest(range(capacidad)) FROM aeronave)
    UNION ALL SELECT tabla, id IN (SELECT id FROM staff), [id] FROM delivered
        WHERE tabla IN ('empleado', 'tripulacion', 'operativo_tierra')
    UNION ALL SELECT 'vuelo', id IN (SELECT id FROM flights), [id] FROM vuelo
    UNION ALL SELECT 'opera_tripulacion',
        id_vuelo IN (SELECT id FROM flights)
            AND id_empleado IN (SELECT id FROM staff WHERE tabla = 'tripulacion'),
        [id_empleado, id_vuelo] FROM roster
    UNION ALL SELECT DISTINCT 'recursos', id IN (SELECT id FROM resources), [id] FROM recursos
    UNION ALL SELECT 'incidencias', id IN (SELECT id FROM incidents), list_prepend(id, list(member))
        FROM (SELECT DISTINCT id FROM incidencias) LEFT JOIN listed USING (id) GROUP BY id
    UNION ALL SELECT DISTINCT 'asignaciones',
        vuelo_id IN (SELECT id FROM flights) AND recurso_id IN (SELECT id FROM resources),
        [vuelo_id, recurso_id] FROM asignaciones
), names AS (
    SELECT unnest([
        'categoria_migratoria', 'persona', 'pasajero', 'ticket', 'checkin', 'equipaje', 'aerolinea',
        'aeronave', 'asiento', 'empleado', 'tripulacion', 'operativo_tierra', 'vuelo',
        'opera_tripulacion', 'recursos', 'incidencias', 'asignaciones'
    ]) AS tabla
)
SELECT tabla, count(*) FILTER (exported) AS filas, count(ids) - filas AS descartadas,
    coalesce(sum(list_sum(ids)) FILTER (exported), 0)::DECIMAL(38, 0) AS suma_ids
FROM names LEFT JOIN candidates USING (tabla)
GROUP BY tabla
