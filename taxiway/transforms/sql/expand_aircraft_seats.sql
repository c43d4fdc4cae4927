SELECT placa AS placa_aeronave, (n // 6 + 1) || chr(65 + (n % 6)::INT) AS codigo
FROM aeronave, unnest(range(capacidad)) seats(n)
