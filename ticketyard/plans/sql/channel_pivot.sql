-- Tickets per category for exactly the Email, Inbound and Outcall channels (inner joins).
SELECT c.category,
       CAST(count(*) FILTER (WHERE ch.channel_name = 'Email') AS BIGINT) AS email,
       CAST(count(*) FILTER (WHERE ch.channel_name = 'Inbound') AS BIGINT) AS inbound,
       CAST(count(*) FILTER (WHERE ch.channel_name = 'Outcall') AS BIGINT) AS outcall
FROM fact_support_tickets f
JOIN categorias c ON f.id_categoria = c.id_categoria
JOIN canales ch ON f.id_canal = ch.id_canal
GROUP BY c.category
ORDER BY c.category NULLS FIRST
