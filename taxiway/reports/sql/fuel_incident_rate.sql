-- uses: incidents
SELECT ruc, nombre AS aerolinea, alianza, count(DISTINCT v.id) AS total_vuelos,
    count(DISTINCT fuel.id) AS incidencias_combustible, count(DISTINCT named) AS vuelos_afectados,
    round((1000 * vuelos_afectados / total_vuelos)::DECIMAL(28, 9), 2)::DOUBLE
        AS tasa_por_1000_vuelos,
    round((100 * vuelos_afectados / total_vuelos)::DECIMAL(28, 9), 2)::DOUBLE
        AS pct_vuelos_afectados
FROM aerolinea JOIN vuelo v ON ruc = ruc_aerolinea
LEFT JOIN (
    SELECT id, unnest(flight_ids) AS named
    FROM incidents WHERE tipo_incidencia = 'Falta_Combustible'
) fuel ON named = v.id
GROUP BY 1, 2, 3
