-- Staged row count and whether staging holds any row.
SELECT CAST(count(*) AS BIGINT) AS staging_rows, count(*) > 0 AS has_rows FROM support_raw
