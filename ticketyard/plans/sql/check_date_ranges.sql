-- Each stored report row with whether its bounds form a valid period.
SELECT id_reporte, fecha_inicio, fecha_fin, coalesce(fecha_fin >= fecha_inicio, false) AS valid FROM reportes_resumen
