-- Each incident once, with its times, weight and id lists worked out.
SELECT DISTINCT ON (id) *,
    valid_time(fecha_reporte) AS reported,
    valid_time(fecha_cierre) AS closed,
    coalesce(list_position(['Leve', 'Moderada', 'Alta', 'Critica'], gravedad), 1) AS weight,
    coalesce(list_sort(list_distinct([r.recurso_id FOR r IN afecta_recursos])), []) AS resource_ids,
    coalesce(list_sort(list_distinct([f.vuelo_id FOR f IN retrasa_vuelos])), []) AS flight_ids
FROM incidencias
