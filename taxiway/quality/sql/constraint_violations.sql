-- uses: csv_lines
SELECT tabla, columna, regla, count(*) AS violaciones, count(DISTINCT archivo) AS archivos
FROM (
    SELECT tabla, archivo, columna, regla FROM csv_fields WHERE regla IS NOT NULL
    UNION ALL SELECT tabla, archivo, '*', motivo FROM csv_lines WHERE motivo = 'formato'
    UNION ALL SELECT tabla, archivo, '*', 'clave' FROM csv_lines WHERE motivo IS NULL AND nth > 1
)
GROUP BY ALL
