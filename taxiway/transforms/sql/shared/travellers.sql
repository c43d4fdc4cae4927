-- Tickets that are checked in or boarded, with the holder's fee category.
SELECT t.*, p.id_categoria, c.nombre AS categoria, c.tarifa
FROM categoria_migratoria c, pasajero p, ticket t
WHERE c.id = p.id_categoria AND p.id_persona = t.id_persona
  AND t.estado_boarding IN ('Check-in', 'Embarcado')
