SELECT id_ticket, id_vuelo, id_persona, estado_boarding, fecha_hora, counter,
    ((fecha_hora AT TIME ZONE 'UTC')::DATE - fecha_emision)::INT AS dias_desde_emision
FROM ticket JOIN checkin USING (id_ticket)
