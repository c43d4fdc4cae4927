-- uses: active
WITH strata AS (
    SELECT tipo, count(*) AS n,
        count(*) FILTER (peak != 'NO PUNTA' AND late) AS a,
        count(*) FILTER (peak != 'NO PUNTA' AND NOT late) AS b,
        count(*) FILTER (peak = 'NO PUNTA' AND late) AS c,
        count(*) FILTER (peak = 'NO PUNTA' AND NOT late) AS d
    FROM active GROUP BY tipo, ruc_aerolinea, clock::DATE
)
SELECT tipo, count(*) AS estratos, sum(n)::BIGINT AS vuelos, sum(a)::BIGINT AS retrasados_punta,
    sum((a + b) * (a + c) / n) AS esperados,
    sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) AS varianza,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS razon_momios,
    abs(retrasados_punta - esperados) > 1.96 * sqrt(varianza) AS significativo
FROM strata WHERE a + b > 0 AND c + d > 0 GROUP BY tipo
