-- Ticket audit rows naming a ticket, linked to the ticket's current unique_id.
WITH a AS (
  SELECT *, CASE WHEN operacion = 'UPDATE' THEN regexp_extract(mensaje, '^ID Ticket: (\d+)\.', 1)
                 ELSE regexp_extract(mensaje, '(^|\n)ID_Ticket: (\d+)(\n|$)', 2) END AS n
  FROM control_procesos WHERE nombre_tabla = 'FACT_SUPPORT' AND operacion IN ('UPDATE', 'DELETE')
)
SELECT CAST(a.n AS BIGINT) AS id_ticket, a.id_proceso, a.operacion, a.fecha_proceso, a.usuario_proceso, a.mensaje,
       f.unique_id AS current_unique_id
FROM a LEFT JOIN fact_support_tickets f ON f.id_ticket = CAST(a.n AS BIGINT)
WHERE a.n <> ''
