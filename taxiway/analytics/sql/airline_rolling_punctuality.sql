-- uses: active
WITH daily AS (
    SELECT ruc_aerolinea, clock::DATE AS fecha, count(*) AS vuelos,
        count(*) FILTER (late) AS retrasados
    FROM active GROUP BY ALL
), weekly AS (
    SELECT d.*, sum(w.vuelos)::BIGINT AS vuelos_7d, sum(w.retrasados)::BIGINT AS retrasados_7d
    FROM daily d
    JOIN daily w ON w.ruc_aerolinea = d.ruc_aerolinea AND w.fecha BETWEEN d.fecha - 6 AND d.fecha
    GROUP BY ALL
)
SELECT *, 100 * retrasados_7d / vuelos_7d AS pct_7d,
    (rank() OVER (PARTITION BY fecha ORDER BY pct_7d))::INT AS puesto
FROM weekly
