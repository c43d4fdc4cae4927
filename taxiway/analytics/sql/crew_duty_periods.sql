-- uses: active, roster
WITH marked AS (
    SELECT *, coalesce(clock > lag(clock) OVER duties + INTERVAL 8 HOUR, true) AS starts,
        origen != lag(destino) OVER duties AS moved
    FROM roster JOIN active USING (id_vuelo)
    WINDOW duties AS (PARTITION BY id_empleado ORDER BY clock, id_vuelo)
), periods AS (
    SELECT id_empleado, inicio, max(hora_programada) AS fin, count(*) AS vuelos,
        count(*) FILTER (moved AND NOT starts) AS saltos
    FROM (
        SELECT *, max(if(starts, hora_programada, NULL))
            OVER (PARTITION BY id_empleado ORDER BY clock, id_vuelo) AS inicio
        FROM marked
    ) GROUP BY 1, 2
)
SELECT *, (epoch_us(inicio) - epoch_us(lag(fin) OVER (PARTITION BY id_empleado ORDER BY inicio)))
    / 36e8 AS descanso_horas
FROM periods
