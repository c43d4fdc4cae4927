WITH RECURSIVE people AS (
    SELECT id_persona, fecha_nacimiento, lower(trim(COLUMNS('documento|nombre|apellido'), ' '))
    FROM pasajero
), marks AS (
    SELECT id_persona, [tipo_documento, numero_documento] AS mark
    FROM people WHERE numero_documento != ''
    UNION ALL
    SELECT id_persona, [nombre, apellido, fecha_nacimiento::TEXT]
    FROM people WHERE '' NOT IN (nombre, apellido) AND fecha_nacimiento != DATE '1900-01-01'
), matches AS (
    SELECT a.id_persona, b.id_persona AS other FROM marks a JOIN marks b USING (mark)
), reaches(id_persona, root) AS (
    SELECT id_persona, id_persona FROM people
    UNION SELECT other, root FROM reaches JOIN matches USING (id_persona) WHERE root < other
)
SELECT id_persona, min(root) AS id_identidad, count(*) OVER (PARTITION BY min(root)) AS registros
FROM reaches GROUP BY 1
