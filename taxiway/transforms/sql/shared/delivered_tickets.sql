-- uses: good_csv
SELECT try_cast(v[1] AS BIGINT) AS id_ticket, try_cast(v[2] AS DECIMAL(10, 2)) AS precio,
    try_cast(v[3] AS DATE) AS fecha_emision, v[4] AS estado_boarding,
    try_cast(v[5] AS BIGINT) AS id_vuelo, try_cast(v[6] AS BIGINT) AS id_persona,
    fecha_entrega, archivo, linea
FROM good_csv WHERE tabla = 'ticket'
