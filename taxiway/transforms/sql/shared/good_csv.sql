-- uses: csv_lines
SELECT * FROM csv_lines WHERE motivo IS NULL
