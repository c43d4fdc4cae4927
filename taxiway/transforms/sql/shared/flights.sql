-- The source flights with their UTC clock time, delay and bands.
SELECT *,
    hora_programada AT TIME ZONE 'UTC' AS clock,
    epoch_us(hora_real) - epoch_us(hora_programada) AS micros,
    micros / 6e7 AS minutes,
    coalesce(estado = 'Retrasado' OR minutes > 15, false) AS late,
    ['Madrugada (0-6)', 'Manana (6-12)', 'Tarde (12-18)', 'Noche (18-24)'][hour(clock) // 6 + 1]
        AS band,
    CASE hour(clock) // 3
        WHEN 2 THEN 'HORA PUNTA (06-09h)' WHEN 6 THEN 'HORA PUNTA (18-21h)' ELSE 'NO PUNTA'
    END AS peak
FROM vuelo
