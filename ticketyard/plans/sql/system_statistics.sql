-- Dimension sizes and the ticket statistics.
WITH g AS (
  SELECT count(*) AS total_tickets,
         CAST(sum(csat_score) AS HUGEINT) * 100 AS cs, count(csat_score) AS cn,
         CAST(sum(item_price) * 100 AS HUGEINT) AS ps, count(item_price) AS pn
  FROM fact_support_tickets
)
SELECT 'Agentes' AS entidad, CAST(count(*) AS BIGINT) AS total, CAST(NULL AS DECIMAL(5,2)) AS csat_promedio, CAST(NULL AS DECIMAL(10,2)) AS precio_promedio FROM agentes
UNION ALL SELECT 'Clientes', CAST(count(*) AS BIGINT), NULL, NULL FROM clientes
UNION ALL SELECT 'Productos', CAST(count(*) AS BIGINT), NULL, NULL FROM productos
UNION ALL SELECT 'Categorías', CAST(count(*) AS BIGINT), NULL, NULL FROM categorias
UNION ALL SELECT 'Canales', CAST(count(*) AS BIGINT), NULL, NULL FROM canales
UNION ALL
SELECT 'Tickets', CAST(total_tickets AS BIGINT),
       CASE WHEN cn > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS BIGINT) * 0.01 AS DECIMAL(5,2)) END,
       CASE WHEN pn > 0 THEN CAST(CAST(sign(ps) * ((2 * abs(ps) + pn) // (2 * pn)) AS BIGINT) * 0.01 AS DECIMAL(10,2)) END
FROM g
