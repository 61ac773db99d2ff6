-- The ten newest audit rows of the 24 hours before the latest audit time.
WITH n AS (SELECT max(fecha_proceso) AS now FROM control_procesos)
SELECT id_proceso, nombre_tabla, CAST(coalesce(filas_afectadas, 0) AS BIGINT) AS filas_afectadas, operacion,
       upper(strftime(fecha_proceso, '%d-%b-%Y %H:%M:%S')) AS fecha, mensaje, estado
FROM control_procesos, n
WHERE fecha_proceso >= n.now - INTERVAL 24 HOUR
ORDER BY fecha_proceso DESC, id_proceso DESC
LIMIT 10
