-- uses: good_csv
SELECT v[1] AS id, try_cast(v[2] AS DECIMAL(6, 2)) AS peso, try_cast(v[3] AS BIGINT) AS id_persona,
    try_cast(v[4] AS BIGINT) AS id_vuelo, archivo, linea
FROM good_csv WHERE tabla = 'equipaje' AND nth = 1
