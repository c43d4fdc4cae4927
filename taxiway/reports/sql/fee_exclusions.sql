SELECT CASE
        WHEN estado_boarding NOT IN ('Check-in', 'Embarcado') THEN 'no_viaja'
        WHEN v.id IS NULL THEN 'vuelo_desconocido'
        WHEN estado = 'Cancelado' THEN 'vuelo_cancelado'
        WHEN id_categoria IS NULL THEN 'pasajero_desconocido'
        WHEN c.id IS NULL THEN 'categoria_desconocida'
        ELSE 'facturable'
    END AS motivo,
    count(*) AS tickets, coalesce(sum(tarifa), 0)::DECIMAL(20, 2) AS tarifas_soles
FROM ticket
LEFT JOIN vuelo v ON v.id = id_vuelo
LEFT JOIN pasajero USING (id_persona)
LEFT JOIN categoria_migratoria c ON c.id = id_categoria
GROUP BY 1
