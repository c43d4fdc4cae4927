SELECT id, ruc_aerolinea, row_number() OVER (PARTITION BY ruc_aerolinea ORDER BY id) AS secuencia,
    left(num_vuelo, 2) || printf('%04d', secuencia) AS codigo
FROM vuelo
