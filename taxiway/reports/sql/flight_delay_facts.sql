-- uses: flights
SELECT id, strftime(clock, '%Y-%m-%dT%H:%M:%SZ') AS programada_iso, hour(clock)::INT AS hora,
    hour(clock - INTERVAL 5 HOUR)::INT AS hora_local, band AS franja_horaria, peak AS franja,
    minutes AS retraso_min, micros // 60000000 AS retraso_min_entero, late::INT AS es_retrasado
FROM flights
