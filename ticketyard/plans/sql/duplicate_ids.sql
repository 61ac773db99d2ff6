-- Staged ids on more than one row (empty text as NULL; NULL ids form one group).
SELECT nullif(unique_id, '') AS unique_id, CAST(count(*) AS BIGINT) AS cant
FROM support_raw GROUP BY nullif(unique_id, '') HAVING count(*) > 1
