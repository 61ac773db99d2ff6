-- The period summary for every calendar month from January 2023 to December 2025.
WITH t AS (
  SELECT date_trunc('month', f.order_date_time) AS m, f.csat_score, f.item_price, f.response_time_minutes,
         c.category AS category_name, ch.channel_name, a.agent_name
  FROM fact_support_tickets f
  LEFT JOIN categorias c ON f.id_categoria = c.id_categoria
  LEFT JOIN canales ch ON f.id_canal = ch.id_canal
  LEFT JOIN agentes a ON f.id_agente = a.id_agente
  WHERE f.order_date_time >= TIMESTAMP '2023-01-01 00:00:00'
    AND f.order_date_time < TIMESTAMP '2026-01-01 00:00:00'
    AND f.order_date_time <= date_trunc('day', f.order_date_time) + INTERVAL '23:59:59'
), g AS (
  SELECT m, category_name, channel_name, agent_name, count(*) AS total_tickets,
         CAST(sum(csat_score) AS HUGEINT) * 100 AS cs, count(csat_score) AS cn,
         CAST(sum(item_price) * 100 AS HUGEINT) AS ps, count(item_price) AS pn,
         CAST(sum(response_time_minutes) * 100 AS HUGEINT) AS rs, count(response_time_minutes) AS rn
  FROM t GROUP BY m, category_name, channel_name, agent_name
)
SELECT CAST(m AS TIMESTAMP) AS fecha_inicio, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS TIMESTAMP) AS fecha_fin,
       category_name, channel_name, agent_name, CAST(total_tickets AS BIGINT) AS total_tickets,
       CASE WHEN cn > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) END AS promedio_csat,
       CASE WHEN pn > 0 THEN CAST(CAST(sign(ps) * ((2 * abs(ps) + pn) // (2 * pn)) AS BIGINT) * 0.01 AS DECIMAL(10,2)) END AS promedio_precio,
       CASE WHEN rn > 0 THEN CAST(CAST(sign(rs) * ((2 * abs(rs) + rn) // (2 * rn)) AS BIGINT) * 0.01 AS DECIMAL(10,2)) END AS promedio_respuesta
FROM g
