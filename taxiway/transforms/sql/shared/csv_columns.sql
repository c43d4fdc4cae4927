-- The declared fields of the delivered CSV tables. size is a length, or the digits before a point.
SELECT tabla, posicion, spec[1] AS columna, spec[2] AS kind, spec[3]::INT AS size, width
FROM (
    SELECT tabla, len(fields) AS width, generate_subscripts(fields, 1) AS posicion,
        split(unnest(fields), ' ') AS spec
    FROM (VALUES
        ('ticket', ['id_ticket long', 'precio decimal 8', 'fecha_emision date',
                    'estado_boarding text 20', 'id_vuelo long', 'id_persona long']),
        ('checkin', ['id_ticket long', 'fecha_hora time', 'counter text 10', 'con_equipaje flag']),
        ('equipaje', ['id text 20', 'peso decimal 4', 'id_persona long', 'id_vuelo long']),
        ('empleado', ['id long', 'nombre text 50', 'apellido text 50', 'fecha_nacimiento date']),
        ('tripulacion', ['id_empleado long', 'num_licencia text 20']),
        ('operativo_tierra', ['id_empleado long', 'area_operativa text 30']),
        ('opera_tripulacion', ['id_empleado long', 'id_vuelo long'])
    ) declared(tabla, fields)
)
