-- Delete requests whose target row is referenced by tickets.
WITH d AS (SELECT DISTINCT ON (change_id) * FROM dimension_changes WHERE operacion = 'DELETE'),
t AS (
  SELECT change_id, nombre_tabla,
         CASE nombre_tabla WHEN 'AGENTES' THEN id_agente WHEN 'CLIENTES' THEN id_cliente WHEN 'PRODUCTOS' THEN id_producto
              WHEN 'CATEGORIAS' THEN id_categoria WHEN 'CANALES' THEN id_canal END AS target_id
  FROM d
)
SELECT t.change_id, t.nombre_tabla, t.target_id, CAST(count(*) AS BIGINT) AS tickets_using
FROM t JOIN fact_support_tickets f ON
  (t.nombre_tabla = 'AGENTES' AND f.id_agente = t.target_id) OR (t.nombre_tabla = 'CLIENTES' AND f.id_cliente = t.target_id)
  OR (t.nombre_tabla = 'PRODUCTOS' AND f.id_producto = t.target_id) OR (t.nombre_tabla = 'CATEGORIAS' AND f.id_categoria = t.target_id)
  OR (t.nombre_tabla = 'CANALES' AND f.id_canal = t.target_id)
GROUP BY 1, 2, 3
