-- uses: delivered_tickets, active
WITH versions AS (
    SELECT *, DATE '-infinity' AS fecha_entrega FROM ticket UNION ALL BY NAME FROM delivered_tickets
), days AS (
    SELECT fecha_entrega AS day FROM delivered_tickets UNION SELECT DATE '-infinity'
), states AS (
    SELECT DISTINCT ON (day, id_ticket) * FROM days JOIN versions ON fecha_entrega <= day
    ORDER BY day, id_ticket, fecha_entrega DESC, archivo DESC, linea DESC
), billable AS (
    SELECT day, id_categoria AS id, id_ticket
    FROM states JOIN active USING (id_vuelo) JOIN pasajero USING (id_persona)
    WHERE estado_boarding IN ('Check-in', 'Embarcado')
)
SELECT day AS fecha_entrega, id AS id_categoria, count(id_ticket) AS pasajeros,
    (pasajeros * tarifa)::DECIMAL(20, 2) AS recaudacion_soles,
    pasajeros - lag(pasajeros) OVER (PARTITION BY id ORDER BY day) AS cambio_pasajeros
FROM (FROM days, categoria_migratoria) LEFT JOIN billable USING (day, id)
GROUP BY day, id, tarifa
QUALIFY isfinite(day)
