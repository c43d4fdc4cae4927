-- uses: good_csv
SELECT DISTINCT try_cast(v[1] AS BIGINT) AS id_empleado, try_cast(v[2] AS BIGINT) AS id_vuelo
FROM good_csv WHERE tabla = 'opera_tripulacion'
