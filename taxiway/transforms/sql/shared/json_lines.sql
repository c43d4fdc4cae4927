-- JSON data lines with their reason for rejection; doc is null unless the line is readable.
WITH declared AS (
    SELECT tabla, kind, '$' || unnest(paths) AS place
    FROM (VALUES
        ('recursos', 'OBJECT', ['', '.manga', '.radar']),
        ('recursos', 'VARCHAR', ['.nombre_tecnico_locacion', '.tipo', '.manga.estado_acople',
                                 '.manga.clase_max', '.radar.frecuencia']),
        ('recursos', 'long', ['.id']),
        ('recursos', 'int', ['.radar.rango_alcance']),
        ('recursos', 'number', ['.manga.longitud']),
        ('incidencias', 'OBJECT', ['', '.afecta_recursos[]', '.retrasa_vuelos[]']),
        ('incidencias', 'ARRAY', ['.afecta_recursos', '.retrasa_vuelos']),
        ('incidencias', 'VARCHAR', ['.gravedad', '.descripcion', '.tipo_incidencia',
                                    '.fecha_reporte', '.fecha_cierre']),
        ('incidencias', 'long', ['.id', '.afecta_recursos[].recurso_id',
                                 '.retrasa_vuelos[].vuelo_id']),
        ('asignaciones', 'OBJECT', ['']),
        ('asignaciones', 'long', ['.vuelo_id', '.recurso_id'])
    ) types(tabla, kind, paths)
), parsed AS (
    SELECT *, if(json_valid(texto), texto, NULL)::JSON AS parsed
    FROM archivo_linea WHERE tabla IN (SELECT tabla FROM declared)
), mistyped AS (
    SELECT DISTINCT archivo, linea, true AS mistyped
    FROM parsed p, json_tree(p.parsed) node, declared d
    WHERE d.tabla = p.tabla AND d.place = regexp_replace(node.fullkey, '\[[0-9]+\]', '[]', 'g')
      AND node.type NOT IN ('NULL', d.kind)
      AND NOT (d.kind = 'number' AND node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
      AND NOT (d.kind = 'long' AND node.type LIKE '%BIGINT'
               AND try_cast(node.atom::TEXT AS BIGINT) IS NOT NULL)
      AND NOT (d.kind = 'int' AND node.type LIKE '%BIGINT'
               AND try_cast(node.atom::TEXT AS INT) IS NOT NULL)
), readable AS (
    SELECT *, if(json_type(parsed) = 'OBJECT' AND mistyped IS NULL, parsed, NULL) AS doc
    FROM parsed LEFT JOIN mistyped USING (archivo, linea)
)
SELECT tabla, fecha_entrega, archivo, linea, texto, doc,
    CASE
        WHEN doc IS NULL THEN 'formato'
        WHEN [k FOR k IN required IF json_extract_string(doc, k) IS NULL] != [] THEN 'nulo'
    END AS motivo,
    json_extract(doc, '$.afecta_recursos')::JSON[] AS resource_items,
    json_extract(doc, '$.retrasa_vuelos')::JSON[] AS flight_items,
    [json_extract_string(r, 'recurso_id')::BIGINT FOR r IN resource_items] AS recursos,
    [json_extract_string(f, 'vuelo_id')::BIGINT FOR f IN flight_items] AS vuelos
FROM readable JOIN (VALUES
    ('recursos', ['id', 'nombre_tecnico_locacion', 'tipo']),
    ('incidencias', ['id', 'gravedad', 'descripcion', 'tipo_incidencia', 'fecha_reporte']),
    ('asignaciones', ['vuelo_id', 'recurso_id'])
) needs(tabla, required) USING (tabla)
