SELECT id AS id_incidencia, item.vuelo_id AS id_vuelo
FROM incidencias, unnest(retrasa_vuelos) items(item)
WHERE item.vuelo_id IS NOT NULL
