-- uses: csv_split
-- Every field of the well-formed lines, with the rule it breaks, if any.
SELECT tabla, archivo, linea, posicion, columna, v[posicion] AS value,
    CASE
        WHEN value IS NULL THEN 'nulo'
        WHEN kind = 'text' THEN if(length(value) > size, 'longitud', NULL)
        WHEN NOT CASE kind
            WHEN 'long' THEN value SIMILAR TO '-?[0-9]{1,18}'
            WHEN 'decimal' THEN value SIMILAR TO '-?[0-9]+(\.[0-9]{1,2})?'
                AND length(regexp_extract(value, '[0-9]+')) <= size
            WHEN 'date' THEN value SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                AND value >= '0001' AND try_cast(value AS DATE) IS NOT NULL
            WHEN 'time' THEN valid_time(value) IS NOT NULL
            WHEN 'flag' THEN value IN ('0', '1')
        END THEN 'tipo'
    END AS regla
FROM csv_split JOIN csv_columns USING (tabla)
WHERE well_formed
