WITH documents(tabla, complete, n) AS (
    SELECT 'recurso', nombre_tecnico_locacion || tipo IS NOT NULL, 1 FROM recursos
    UNION ALL SELECT 'asignacion', vuelo_id IS NOT NULL AND recurso_id IS NOT NULL, 1
        FROM asignaciones
    UNION ALL
    SELECT unnest(['incidencia', 'incidencia_afecta_recurso', 'incidencia_retrasa_vuelo']),
        gravedad || descripcion || tipo_incidencia || fecha_reporte IS NOT NULL,
        unnest([1, list_count([r.recurso_id FOR r IN afecta_recursos]),
                list_count([f.vuelo_id FOR f IN retrasa_vuelos])])
    FROM incidencias
)
SELECT tabla, 'raw/ms3/' || tabla || '/2026-04-25' AS ruta, count(complete) AS documentos,
    count(*) FILTER (NOT complete) AS rechazados,
    coalesce(sum(n) FILTER (complete), 0)::BIGINT AS filas
FROM unnest(['recurso', 'incidencia', 'asignacion', 'incidencia_afecta_recurso',
             'incidencia_retrasa_vuelo']) names(tabla)
LEFT JOIN documents USING (tabla)
GROUP BY 1
