-- uses: flights
SELECT * RENAME (id AS id_vuelo) FROM flights WHERE estado != 'Cancelado'
