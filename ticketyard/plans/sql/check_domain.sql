-- Scores outside 1-5 and audit operations outside the allowed set.
SELECT 'fact_support_tickets' AS table_name, id_ticket AS row_id, 'csat_score' AS column_name, CAST(csat_score AS VARCHAR) AS bad_value
FROM fact_support_tickets WHERE csat_score NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'control_procesos', id_proceso, 'operacion', operacion
FROM control_procesos WHERE operacion NOT IN ('INSERT', 'UPDATE', 'DELETE', 'TRUNCATE')
