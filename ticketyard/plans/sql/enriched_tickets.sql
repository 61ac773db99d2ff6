-- Every ticket with the attributes of its five dimension rows.
SELECT f.*, a.agent_name, a.supervisor, a.manager, a.tenure_bucket, cl.customer_city, p.product_category,
       c.category, c.sub_category, ch.channel_name
FROM fact_support_tickets f
LEFT JOIN agentes a ON f.id_agente = a.id_agente
LEFT JOIN clientes cl ON f.id_cliente = cl.id_cliente
LEFT JOIN productos p ON f.id_producto = p.id_producto
LEFT JOIN categorias c ON f.id_categoria = c.id_categoria
LEFT JOIN canales ch ON f.id_canal = ch.id_canal
