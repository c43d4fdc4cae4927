-- uses: snapshots
-- One row per snapshot row and compared column, with its value as text.
FROM (SELECT id, step, newest, COLUMNS(* EXCLUDE (id, fecha_snapshot, step, newest))::TEXT
      FROM snapshots)
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id, step, newest))))
