-- Staged natural keys that match no dimension row, with the staging rows carrying them.
WITH s AS (
  SELECT nullif(agent_name, '') AS ag, nullif(customer_city, '') AS ci, nullif(product_category, '') AS pr,
         nullif(category, '') AS ca, nullif(sub_category, '') AS su, nullif(channel_name, '') AS ch
  FROM support_raw
)
SELECT 'agentes' AS dimension, ag AS key_value, CAST(NULL AS VARCHAR) AS sub_category, CAST(count(*) AS BIGINT) AS staging_rows
FROM s WHERE ag IS NOT NULL AND ag NOT IN (SELECT agent_name FROM agentes WHERE agent_name IS NOT NULL) GROUP BY ag
UNION ALL
SELECT 'clientes', ci, NULL, CAST(count(*) AS BIGINT)
FROM s WHERE ci IS NOT NULL AND ci NOT IN (SELECT customer_city FROM clientes WHERE customer_city IS NOT NULL) GROUP BY ci
UNION ALL
SELECT 'productos', pr, NULL, CAST(count(*) AS BIGINT)
FROM s WHERE pr IS NOT NULL AND pr NOT IN (SELECT product_category FROM productos WHERE product_category IS NOT NULL) GROUP BY pr
UNION ALL
SELECT 'categorias', ca, su, CAST(count(*) AS BIGINT)
FROM s WHERE ca IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categorias c WHERE c.category = s.ca AND c.sub_category = s.su)
GROUP BY ca, su
UNION ALL
SELECT 'canales', ch, NULL, CAST(count(*) AS BIGINT)
FROM s WHERE ch IS NOT NULL AND ch NOT IN (SELECT channel_name FROM canales WHERE channel_name IS NOT NULL) GROUP BY ch
