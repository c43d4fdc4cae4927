-- uses: flights
WITH levels AS (
    SELECT ['POR FRANJA', 'POR AEROLINEA', 'GLOBAL'][grouping(band, nombre)] AS grupo,
        if(grouping(band, nombre) = 3, 'Todo el periodo', coalesce(band, nombre)) AS categoria,
        count(*) AS vuelos, avg(minutes) AS retraso_promedio_min,
        stddev_pop(minutes) AS desv_estandar_min, quantile_cont(minutes, 0.5) AS p50,
        quantile_cont(minutes, 0.9) AS p90, quantile_cont(minutes, 0.99) AS p99
    FROM flights LEFT JOIN aerolinea ON ruc = ruc_aerolinea
    WHERE tipo = 'Internacional' AND estado IN ('Retrasado', 'Despegado', 'Aterrizado')
      AND minutes IS NOT NULL
    GROUP BY GROUPING SETS ((), (band), (nombre))
)
SELECT grupo, categoria, vuelos, round(COLUMNS('_min$|^p[0-9]')::DECIMAL(28, 9), 2)::DOUBLE
FROM levels
WHERE categoria IS NOT NULL AND (grupo != 'POR AEROLINEA' OR vuelos >= 30)
ORDER BY 1, 4 DESC, 2
LIMIT 100
