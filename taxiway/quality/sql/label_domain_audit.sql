WITH found(columna, valor, allowed) AS (
    SELECT 'vuelo.estado', estado,
        ['Programado', 'Embarcando', 'Despegado', 'Aterrizado', 'Retrasado', 'Cancelado'] FROM vuelo
    UNION ALL SELECT 'vuelo.tipo', tipo, ['Nacional', 'Internacional'] FROM vuelo
    UNION ALL SELECT 'ticket.estado_boarding', estado_boarding,
        ['Emitido', 'Check-in', 'Embarcado', 'No-show', 'Cancelado'] FROM ticket
    UNION ALL SELECT 'pasajero.tipo_documento', tipo_documento,
        ['DNI', 'Pasaporte', 'Carnet de Extranjeria'] FROM pasajero
    UNION ALL SELECT 'aeronave.clase', clase, ['A', 'B', 'C', 'D', 'E', 'F'] FROM aeronave
    UNION ALL SELECT 'recursos.tipo', tipo, ['manga', 'radar'] FROM recursos
    UNION ALL SELECT 'incidencias.gravedad', gravedad,
        ['Leve', 'Moderada', 'Alta', 'Critica'] FROM incidencias
    UNION ALL SELECT 'incidencias.tipo_incidencia', tipo_incidencia,
        ['Falla_Radar', 'Inundacion', 'Falta_Combustible', 'Saturacion_Vial', 'Manga_Inoperativa',
         'Otro'] FROM incidencias
)
SELECT columna, valor, filas,
    [a FOR a IN allowed IF valor SIMILAR TO '[ -~]*' AND lower(a) = lower(trim(valor, ' '))][1]
        AS sugerido
FROM (SELECT *, count(*) AS filas FROM found GROUP BY ALL)
WHERE valor IS NULL OR NOT list_contains(allowed, valor)
