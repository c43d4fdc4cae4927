SELECT vuelo_id AS id_vuelo, recurso_id AS id_recurso FROM asignaciones
