-- uses: active
SELECT ruc_aerolinea, tipo, count(*) AS vuelos, count(*) FILTER (late) AS retrasados_exacto,
    count(*) FILTER (estado = 'Retrasado' OR minutes >= 16) AS retrasados_lago,
    retrasados_exacto - retrasados_lago AS discrepantes,
    avg(minutes) AS media_exacta, avg(micros // 60000000) AS media_lago,
    stddev_pop(minutes) AS desv_exacta, stddev_samp(micros // 60000000) AS desv_lago
FROM active
GROUP BY 1, 2
