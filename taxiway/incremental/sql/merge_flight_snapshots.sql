-- uses: snapshots
SELECT id, estado, placa_aeronave, ruc_aerolinea, hora_programada, hora_real,
    min(fecha_snapshot) OVER (PARTITION BY id) AS primera_fecha, fecha_snapshot AS ultima_fecha,
    NOT newest AS eliminado
FROM snapshots
QUALIFY step = max(step) OVER (PARTITION BY id)
