-- uses: travellers, snapshots
SELECT categoria, tarifa AS tarifa_tuua_soles, count(*) AS pasajeros,
    sum(tarifa)::DECIMAL(20, 2) AS recaudacion_soles,
    round((100 * sum(tarifa) / nullif(sum(sum(tarifa)) OVER (), 0))::DECIMAL(28, 9), 2)::DOUBLE
        AS share_pct
FROM travellers JOIN snapshots ON id = id_vuelo AND newest AND estado != 'Cancelado'
GROUP BY id_categoria, categoria, tarifa
