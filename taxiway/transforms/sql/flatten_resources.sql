SELECT id, nombre_tecnico_locacion, tipo, manga.*, radar.* FROM recursos
