-- uses: travellers, active
SELECT (3 - bit_count(grouping(airline, month, category)))::INT AS nivel,
    coalesce(airline, '*') AS ruc_aerolinea, coalesce(month, '*') AS mes,
    coalesce(category, '*') AS categoria, count(*) AS pasajeros,
    count(DISTINCT id_persona) AS personas, sum(tarifa)::DECIMAL(20, 2) AS recaudacion_soles
FROM (
    SELECT ruc_aerolinea AS airline, strftime(clock, '%Y-%m') AS month, categoria AS category,
        id_persona, tarifa
    FROM travellers JOIN active USING (id_vuelo)
)
GROUP BY ROLLUP (airline, month, category)
HAVING count(*) > 0
