SELECT id_persona, count(*) AS tickets_estimados, (sum(count(*)) OVER ())::BIGINT AS total_tickets
FROM ticket GROUP BY 1
QUALIFY tickets_estimados * 1000 > total_tickets
