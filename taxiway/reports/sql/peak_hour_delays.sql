-- uses: active
SELECT peak AS franja, tipo, count(*) AS vuelos, count(*) FILTER (late) AS vuelos_retrasados,
    round((100 * avg(late::INT))::DECIMAL(28, 9), 2)::DOUBLE AS pct_retrasados,
    round(avg(minutes)::DECIMAL(28, 9), 2)::DOUBLE AS retraso_promedio_min,
    round(quantile_cont(minutes, 0.9)::DECIMAL(28, 9), 2)::DOUBLE AS retraso_p90_min
FROM active
GROUP BY ALL
