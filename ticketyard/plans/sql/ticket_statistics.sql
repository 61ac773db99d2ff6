-- Ticket count with exact rounded CSAT and price means.
WITH g AS (
  SELECT count(*) AS total_tickets,
         CAST(sum(csat_score) AS HUGEINT) * 100 AS cs, count(csat_score) AS cn,
         CAST(sum(item_price) * 100 AS HUGEINT) AS ps, count(item_price) AS pn
  FROM fact_support_tickets
)
SELECT CAST(total_tickets AS BIGINT) AS total_tickets,
       CASE WHEN cn > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) END AS csat_promedio,
       CASE WHEN pn > 0 THEN CAST(CAST(sign(ps) * ((2 * abs(ps) + pn) // (2 * pn)) AS BIGINT) * 0.01 AS DECIMAL(10,2)) END AS precio_promedio
FROM g
