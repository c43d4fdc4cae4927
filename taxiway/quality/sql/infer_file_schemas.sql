-- uses: csv_fields
WITH profile AS (
    SELECT tabla, posicion, count(nullif(value, '')) AS valores, count(*) - valores AS vacios,
        count(*) FILTER (value SIMILAR TO '-?[0-9]{1,18}') AS enteros,
        count(*) FILTER (value SIMILAR TO '-?[0-9]{1,18}(\.[0-9]+)?') AS numeros,
        coalesce(max(length(value)), 0)::INT AS longitud_max
    FROM csv_fields GROUP BY 1, 2
), headers AS (
    SELECT tabla, first(texto ORDER BY fecha_entrega, archivo) AS header
    FROM archivo_linea WHERE linea = 1 GROUP BY 1
)
SELECT tabla, posicion::INT AS posicion, split(header, ',')[posicion] AS columna,
    CASE WHEN valores = 0 THEN 'string' WHEN enteros >= 0.95 * valores THEN 'bigint'
         WHEN numeros >= 0.95 * valores THEN 'double' ELSE 'string' END AS tipo,
    valores, vacios, enteros, numeros, longitud_max
FROM profile LEFT JOIN headers USING (tabla)
