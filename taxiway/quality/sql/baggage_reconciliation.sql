-- uses: bags
WITH findings AS (
    SELECT id_vuelo, peso,
        (id_vuelo, id_persona) NOT IN (
            SELECT (id_vuelo, id_persona) FROM ticket
            WHERE estado_boarding IN ('Check-in', 'Embarcado')
        ) AS unaccompanied
    FROM bags
    UNION ALL
    SELECT id_vuelo, NULL, false FROM (
        SELECT id_vuelo, id_persona FROM ticket JOIN checkin USING (id_ticket) WHERE con_equipaje
        EXCEPT SELECT id_vuelo, id_persona FROM bags
    )
)
SELECT id_vuelo, count(peso) AS maletas, coalesce(sum(peso), 0)::DECIMAL(20, 2) AS kilos,
    count(*) FILTER (unaccompanied) AS maletas_sin_viajero,
    count(*) - count(peso) AS personas_sin_maleta
FROM findings GROUP BY 1
