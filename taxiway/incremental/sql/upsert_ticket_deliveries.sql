-- uses: delivered_tickets
WITH final AS (
    SELECT DISTINCT ON (id_ticket) * EXCLUDE (fecha_entrega, archivo, linea)
    FROM (FROM ticket UNION ALL BY NAME FROM delivered_tickets)
    ORDER BY id_ticket, fecha_entrega DESC NULLS LAST, archivo DESC, linea DESC
)
SELECT f.*,
    CASE WHEN t.id_ticket IS NULL THEN 'insertado' WHEN f = t THEN 'sin_cambio'
         ELSE 'actualizado' END AS accion
FROM final f LEFT JOIN ticket t ON t.id_ticket = f.id_ticket
