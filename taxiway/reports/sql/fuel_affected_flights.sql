-- uses: incidents, flights
SELECT flights.id AS id_vuelo, ruc_aerolinea, num_vuelo, estado, minutes AS retraso_min,
    count(*) AS incidencias_combustible
FROM flights JOIN (
    SELECT unnest(flight_ids) AS named FROM incidents WHERE tipo_incidencia = 'Falta_Combustible'
) ON named = flights.id
GROUP BY ALL
