SELECT archivo, linea, if(p[1] SIMILAR TO '-?[0-9]{1,18}', try_cast(p[1] AS BIGINT), NULL) AS id,
    p[2] AS nombre, p[3] AS apellido, p[4] AS fecha_nacimiento, len(p)::INT AS campos,
    len(p) != 4 AS desplazada
FROM (SELECT *, split(texto, ',') AS p FROM archivo_linea WHERE tabla = 'empleado' AND linea > 1)
