-- Stored periods with tickets loaded after the period was generated.
WITH p AS (
  SELECT fecha_inicio, fecha_fin, max(fecha_generacion) AS generated_at
  FROM reportes_resumen WHERE fecha_fin >= fecha_inicio GROUP BY 1, 2
)
SELECT p.fecha_inicio, p.fecha_fin, p.generated_at, CAST(count(*) AS BIGINT) AS late_tickets
FROM p JOIN fact_support_tickets f
  ON f.order_date_time BETWEEN p.fecha_inicio AND p.fecha_fin + INTERVAL '23:59:59'
 AND f.fecha_creacion > p.generated_at
GROUP BY 1, 2, 3
