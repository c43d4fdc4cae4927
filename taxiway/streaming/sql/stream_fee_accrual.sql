-- uses: travellers, active
SELECT (fecha_hora AT TIME ZONE 'UTC')::DATE AS fecha, id_categoria, categoria,
    count(*) AS pasajeros, sum(tarifa)::DECIMAL(20, 2) AS recaudacion_soles
FROM checkin JOIN travellers USING (id_ticket) JOIN active USING (id_vuelo)
GROUP BY ALL
