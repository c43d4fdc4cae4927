SELECT * FROM (
    SELECT 'incidencia_afecta_recurso' AS tabla, id AS id_incidencia,
        unnest(afecta_recursos).recurso_id AS id_destino
    FROM incidencias
    UNION ALL
    SELECT 'incidencia_retrasa_vuelo', id, unnest(retrasa_vuelos).vuelo_id FROM incidencias
) WHERE id_destino IS NOT NULL
