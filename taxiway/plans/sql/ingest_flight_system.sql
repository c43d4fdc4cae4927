WITH sizes(tabla, cabecera, n, empty) AS (
    SELECT 'aerolinea', 'ruc,nombre,alianza', count(*), sum(len([v FOR v IN fields IF v = '']))
    FROM (SELECT [ruc, nombre, alianza] AS fields FROM aerolinea)
    UNION ALL
    SELECT 'aeronave', 'placa,modelo,fabricante,capacidad,clase', count(*),
        sum(len([v FOR v IN fields IF v = '']))
    FROM (SELECT [placa, modelo, fabricante, clase] AS fields FROM aeronave)
    UNION ALL
    SELECT 'vuelo', 'id,num_vuelo,hora_programada,hora_real,estado,tipo,origen,destino,'
        || 'placa_aeronave,ruc_aerolinea', count(*), sum(len([v FOR v IN fields IF v = '']))
    FROM (SELECT [num_vuelo, coalesce(hora_real::TEXT, ''), estado, tipo, origen, destino,
                  placa_aeronave, ruc_aerolinea] AS fields FROM vuelo)
)
SELECT tabla, 'raw/ms2/' || tabla || '/2026-04-25' AS ruta, cabecera, n AS filas_leidas,
    n AS filas_escritas, coalesce(empty, 0)::BIGINT AS campos_vacios
FROM sizes
