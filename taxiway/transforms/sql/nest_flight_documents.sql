-- uses: incidents
SELECT v.id, v.estado,
    (SELECT nombre FROM aerolinea WHERE ruc = v.ruc_aerolinea) AS aerolinea,
    (SELECT count(*) FROM ticket WHERE id_vuelo = v.id) AS tickets,
    used.tickets_efectivos, coalesce(used.ventas, 0)::DECIMAL(20, 2) AS ventas,
    array(SELECT DISTINCT recurso_id FROM asignaciones
          WHERE vuelo_id = v.id AND recurso_id IS NOT NULL ORDER BY 1) AS recursos,
    array(SELECT n.id FROM (SELECT id, unnest(flight_ids) AS named FROM incidents) n
          WHERE named = v.id ORDER BY 1) AS incidencias
FROM vuelo v, LATERAL (
    SELECT count(*) AS tickets_efectivos, sum(precio) AS ventas
    FROM ticket WHERE id_vuelo = v.id AND estado_boarding IN ('Check-in', 'Embarcado')
) used
