-- Non-null ticket foreign keys without a parent row.
SELECT id_ticket, 'id_agente' AS column_name, id_agente AS missing_id FROM fact_support_tickets
WHERE id_agente IS NOT NULL AND id_agente NOT IN (SELECT id_agente FROM agentes WHERE id_agente IS NOT NULL)
UNION ALL SELECT id_ticket, 'id_cliente', id_cliente FROM fact_support_tickets
WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM clientes WHERE id_cliente IS NOT NULL)
UNION ALL SELECT id_ticket, 'id_producto', id_producto FROM fact_support_tickets
WHERE id_producto IS NOT NULL AND id_producto NOT IN (SELECT id_producto FROM productos WHERE id_producto IS NOT NULL)
UNION ALL SELECT id_ticket, 'id_categoria', id_categoria FROM fact_support_tickets
WHERE id_categoria IS NOT NULL AND id_categoria NOT IN (SELECT id_categoria FROM categorias WHERE id_categoria IS NOT NULL)
UNION ALL SELECT id_ticket, 'id_canal', id_canal FROM fact_support_tickets
WHERE id_canal IS NOT NULL AND id_canal NOT IN (SELECT id_canal FROM canales WHERE id_canal IS NOT NULL)
