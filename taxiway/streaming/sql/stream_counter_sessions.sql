WITH starts AS (
    SELECT counter, fecha_hora AS inicio FROM checkin
    QUALIFY coalesce(epoch_us(fecha_hora)
        - lag(epoch_us(fecha_hora)) OVER (PARTITION BY counter ORDER BY fecha_hora)
        > 30 * 6e7, true)
)
SELECT c.counter, inicio, max(fecha_hora) AS fin, count(*) AS checkins,
    count(*) FILTER (c.con_equipaje) AS con_equipaje
FROM checkin c ASOF JOIN starts s ON c.counter = s.counter AND fecha_hora >= inicio
GROUP BY 1, 2
