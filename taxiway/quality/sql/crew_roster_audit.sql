-- uses: active, roster
SELECT id_vuelo, count(id_empleado) AS tripulantes,
    count(id_empleado) FILTER (
        id_empleado::TEXT NOT IN (SELECT key FROM good_csv WHERE tabla = 'tripulacion')
    ) AS sin_licencia,
    count(id_empleado) FILTER (
        id_empleado::TEXT NOT IN (SELECT key FROM good_csv WHERE tabla = 'empleado')
    ) AS sin_ficha
FROM active LEFT JOIN roster USING (id_vuelo)
GROUP BY 1
HAVING tripulantes NOT BETWEEN 3 AND 6 OR sin_licencia + sin_ficha > 0
