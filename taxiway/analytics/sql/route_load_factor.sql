-- uses: active
SELECT ruc_aerolinea, origen, destino, count(*) AS vuelos, sum(capacidad)::BIGINT AS asientos,
    sum(aboard)::BIGINT AS pasajeros, sum(absent)::BIGINT AS no_shows,
    count(*) FILTER (booked > capacidad) AS vuelos_sobrevendidos, pasajeros / asientos AS ocupacion
FROM (
    SELECT id_vuelo, ruc_aerolinea, origen, destino, capacidad,
        count(*) FILTER (estado_boarding IN ('Check-in', 'Embarcado')) AS aboard,
        count(*) FILTER (estado_boarding = 'No-show') AS absent,
        count(*) FILTER (estado_boarding != 'Cancelado') AS booked
    FROM active JOIN aeronave ON placa = placa_aeronave LEFT JOIN ticket USING (id_vuelo)
    WHERE capacidad > 0
    GROUP BY ALL
)
GROUP BY 1, 2, 3
