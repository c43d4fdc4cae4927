-- uses: good_csv
SELECT archivo, linea, try_cast(v[1] AS BIGINT) AS id_ticket, valid_time(written) AS fecha_hora,
    v[3] AS counter, v[4] = '1' AS con_equipaje
FROM (SELECT *, v[2] AS written FROM good_csv WHERE tabla = 'checkin')
