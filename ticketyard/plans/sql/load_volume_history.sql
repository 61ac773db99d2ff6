-- Rows inserted per load day and model table.
SELECT CAST(fecha_carga_parametro AS DATE) AS load_day, nombre_tabla, CAST(count(*) AS BIGINT) AS runs,
       CAST(sum(coalesce(filas_afectadas, 0)) AS BIGINT) AS rows_inserted
FROM control_procesos
WHERE operacion = 'INSERT' AND estado = 'EXITOSO' AND fecha_carga_parametro IS NOT NULL
  AND nombre_tabla IN ('AGENTES', 'CLIENTES', 'PRODUCTOS', 'CATEGORIAS', 'CANALES', 'FACT_SUPPORT')
GROUP BY 1, 2
