-- uses: csv_lines, json_lines
SELECT archivo, linea, tabla, texto, motivo FROM csv_lines WHERE motivo IS NOT NULL
UNION ALL
SELECT archivo, linea, tabla, texto, motivo FROM json_lines WHERE motivo IS NOT NULL
