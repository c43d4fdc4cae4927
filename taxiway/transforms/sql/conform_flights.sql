-- uses: snapshots
SELECT s.* EXCLUDE (step, newest),
    s.hora_programada IS NULL OR (s.hora_real IS NULL AND coalesce(raw.hora_real, '') != '')
        AS hora_invalida
FROM snapshots s JOIN vuelo_lake raw USING (id, fecha_snapshot)
