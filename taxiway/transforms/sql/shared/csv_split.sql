-- uses: csv_columns
-- CSV data lines. A line is well formed if its fields, put together again, give the line.
SELECT *,
    regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw,
    array_to_string(raw, ',') = texto AND len(raw) = width AS well_formed,
    [if(f[1] = '"', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN raw] AS v
FROM archivo_linea JOIN (SELECT DISTINCT tabla, width FROM csv_columns) USING (tabla)
WHERE linea > 1
