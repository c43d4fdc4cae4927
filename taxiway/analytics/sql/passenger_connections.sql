-- uses: active
WITH legs AS (
    SELECT *, row_number() OVER (PARTITION BY id_persona ORDER BY clock, id_vuelo) AS n
    FROM (SELECT DISTINCT id_persona, id_vuelo FROM ticket
          WHERE estado_boarding IN ('Check-in', 'Embarcado'))
    JOIN active USING (id_vuelo)
)
SELECT a.origen, a.destino AS escala, b.destino, count(*) AS conexiones,
    count(DISTINCT a.id_persona) AS personas,
    avg(epoch_us(b.clock) - epoch_us(a.clock)) / 6e7 AS minutos_promedio,
    count(*) FILTER (epoch_us(b.hora_real) - epoch_us(a.hora_real) < 45 * 6e7) AS ajustadas
FROM legs a JOIN legs b ON b.id_persona = a.id_persona AND b.n = a.n + 1
WHERE a.destino = b.origen AND b.clock > a.clock AND b.clock <= a.clock + INTERVAL 6 HOUR
GROUP BY 1, 2, 3
