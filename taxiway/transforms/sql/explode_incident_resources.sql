SELECT id AS id_incidencia, item.recurso_id AS id_recurso
FROM incidencias, unnest(afecta_recursos) items(item)
WHERE item.recurso_id IS NOT NULL
