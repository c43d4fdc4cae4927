-- uses: active
WITH linked AS (
    SELECT *, coalesce(late AND lag(late) OVER rotation
                       AND clock <= lag(clock) OVER rotation + INTERVAL 6 HOUR, false) AS follows
    FROM active WINDOW rotation AS (PARTITION BY placa_aeronave ORDER BY clock, id_vuelo)
), headed AS (
    SELECT *, last_value(if(follows, NULL, id_vuelo) IGNORE NULLS)
        OVER (PARTITION BY placa_aeronave ORDER BY clock, id_vuelo) AS id_vuelo_inicial
    FROM linked
)
SELECT id_vuelo_inicial, last(id_vuelo ORDER BY clock, id_vuelo) AS id_vuelo_final, placa_aeronave,
    count(*) AS vuelos, sum(minutes) AS retraso_total_min
FROM headed GROUP BY 1, 3 HAVING count(*) > 1
