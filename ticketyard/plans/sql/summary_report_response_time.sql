-- Period summary with the mean response time derived from report and response times (minutes, exact, rounded once).
WITH t AS (
  SELECT f.csat_score, f.item_price,
         CASE WHEN f.issue_reported_at IS NOT NULL AND f.issue_responded IS NOT NULL
              THEN epoch_us(f.issue_responded) - epoch_us(f.issue_reported_at) END AS resp_us,
         c.category AS category_name, ch.channel_name, a.agent_name
  FROM fact_support_tickets f
  LEFT JOIN categorias c ON f.id_categoria = c.id_categoria
  LEFT JOIN canales ch ON f.id_canal = ch.id_canal
  LEFT JOIN agentes a ON f.id_agente = a.id_agente
  WHERE f.order_date_time BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
), g AS (
  SELECT category_name, channel_name, agent_name, count(*) AS total_tickets,
         CAST(sum(csat_score) AS HUGEINT) * 100 AS cs, count(csat_score) AS cn,
         CAST(sum(item_price) * 100 AS HUGEINT) AS ps, count(item_price) AS pn,
         CAST(sum(resp_us) AS HUGEINT) * 100 AS rs, CAST(count(resp_us) AS HUGEINT) * 60000000 AS rn
  FROM t GROUP BY category_name, channel_name, agent_name
)
SELECT TIMESTAMP '2023-01-01 00:00:00' AS fecha_inicio, TIMESTAMP '2025-12-31 00:00:00' AS fecha_fin,
       category_name, channel_name, agent_name, CAST(total_tickets AS BIGINT) AS total_tickets,
       CASE WHEN cn > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) END AS promedio_csat,
       CASE WHEN pn > 0 THEN CAST(CAST(sign(ps) * ((2 * abs(ps) + pn) // (2 * pn)) AS BIGINT) * 0.01 AS DECIMAL(10,2)) END AS promedio_precio,
       CASE WHEN rn > 0 THEN CAST(CAST(sign(rs) * ((2 * abs(rs) + rn) // (2 * rn)) AS BIGINT) * 0.01 AS DECIMAL(10,2)) END AS promedio_respuesta
FROM g
