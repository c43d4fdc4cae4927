-- Every snapshot row in one layout with typed times; step numbers the snapshot dates.
SELECT id, fecha_snapshot,
    coalesce(num_vuelo, numero) AS num_vuelo,
    valid_time(hora_programada) AS hora_programada,
    valid_time(hora_real) AS hora_real,
    estado, tipo, origen, destino, placa_aeronave,
    coalesce(ruc_aerolinea, aerolinea_ruc) AS ruc_aerolinea,
    dense_rank() OVER (ORDER BY fecha_snapshot) AS step,
    fecha_snapshot = max(fecha_snapshot) OVER () AS newest
FROM vuelo_lake
