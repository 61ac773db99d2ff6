-- Audit rows of runs that ended in error.
SELECT id_proceso, nombre_tabla, fecha_proceso, mensaje FROM control_procesos WHERE estado = 'ERROR'
ORDER BY fecha_proceso, id_proceso
