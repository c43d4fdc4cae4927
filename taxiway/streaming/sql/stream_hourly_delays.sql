-- uses: active
SELECT date_trunc('hour', clock) AT TIME ZONE 'UTC' AS hora, tipo, peak != 'NO PUNTA' AS es_punta,
    count(*) AS vuelos, count(*) FILTER (late) AS vuelos_retrasados,
    avg(minutes) AS retraso_promedio_min, max(minutes) AS retraso_max_min
FROM active GROUP BY ALL
