-- uses: flights
SELECT * FROM (
    SELECT t.id_ticket,
        unnest([
            if(estado_boarding IN ('Check-in', 'Embarcado') AND c.id_ticket IS NULL,
               'sin_checkin', NULL),
            if(estado_boarding IN ('Emitido', 'No-show', 'Cancelado') AND c.id_ticket IS NOT NULL,
               'checkin_indebido', NULL),
            if(estado = 'Cancelado' AND estado_boarding != 'Cancelado', 'vuelo_cancelado', NULL),
            if(fecha_hora > hora_programada, 'checkin_tardio', NULL),
            if(fecha_emision > clock::DATE, 'emision_tardia', NULL)
        ]) AS regla,
        id_vuelo, estado_boarding
    FROM ticket t
    LEFT JOIN checkin c ON c.id_ticket = t.id_ticket
    LEFT JOIN flights ON flights.id = id_vuelo
) WHERE regla IS NOT NULL
