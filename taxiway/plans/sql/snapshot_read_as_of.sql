SELECT id, fecha_snapshot, coalesce(num_vuelo, numero) AS num_vuelo, hora_programada,
    nullif(hora_real, '') AS hora_real, estado, tipo, placa_aeronave,
    coalesce(ruc_aerolinea, aerolinea_ruc) AS ruc_aerolinea
FROM vuelo_lake
WHERE fecha_snapshot = (
    SELECT max(fecha_snapshot) FROM vuelo_lake WHERE fecha_snapshot <= DATE '2026-04-20')
