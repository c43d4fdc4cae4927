-- uses: csv_fields
-- CSV data lines with their reason for rejection; nth counts the good lines of a key.
SELECT *, row_number() OVER (PARTITION BY tabla, key ORDER BY fecha_entrega, archivo, linea) AS nth
FROM (
    SELECT tabla, fecha_entrega, archivo, linea, texto, v,
        if(well_formed, [r FOR r IN ['nulo', 'tipo', 'longitud'] IF r IN broken][1], 'formato')
            AS motivo,
        CASE
            WHEN motivo IS NOT NULL THEN NULL
            WHEN tabla = 'equipaje' THEN v[1]
            WHEN tabla = 'opera_tripulacion' THEN v[1]::BIGINT || ' ' || v[2]::BIGINT
            ELSE v[1]::BIGINT::TEXT
        END AS key
    FROM csv_split LEFT JOIN (
        SELECT archivo, linea, list(regla) AS broken FROM csv_fields GROUP BY ALL
    ) USING (archivo, linea)
)
