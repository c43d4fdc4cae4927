-- uses: travellers, snapshots
SELECT fecha_snapshot, count(DISTINCT id) AS vuelos,
    count(DISTINCT id) FILTER (estado != 'Cancelado') AS vuelos_activos,
    count(DISTINCT id) FILTER (estado = 'Retrasado'
        OR (estado != 'Cancelado' AND epoch(hora_real) - epoch(hora_programada) >= 16 * 60))
        AS vuelos_retrasados,
    count(id_ticket) FILTER (estado != 'Cancelado') AS pasajeros,
    coalesce(sum(tarifa) FILTER (estado != 'Cancelado'), 0)::DECIMAL(20, 2) AS recaudacion_soles
FROM snapshots LEFT JOIN travellers ON id = id_vuelo
GROUP BY 1
