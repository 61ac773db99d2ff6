-- Per staging batch: size, load-window error against 2024-01-01 09:00:00, integrity counts, readiness.
WITH s AS (
  SELECT load_timestamp, nullif(unique_id, '') AS uid, nullif(agent_name, '') AS ag, nullif(channel_name, '') AS ch,
         nullif(category, '') AS ca
  FROM support_raw
), b AS (
  SELECT load_timestamp, CAST(count(*) AS BIGINT) AS staged_rows,
         CAST(count(*) FILTER (WHERE ag IS NULL OR ch IS NULL OR ca IS NULL) AS BIGINT) AS rows_missing_fields,
         CAST(count(*) FILTER (WHERE ag IS NULL OR ch IS NULL OR ca IS NULL OR uid IS NULL) AS BIGINT) AS invalid_rows
  FROM s GROUP BY load_timestamp
), d AS (
  SELECT load_timestamp, CAST(count(*) AS BIGINT) AS duplicate_id_groups
  FROM (SELECT load_timestamp, uid FROM s GROUP BY load_timestamp, uid HAVING count(*) > 1) GROUP BY load_timestamp
), e AS (
  SELECT b.*, coalesce(d.duplicate_id_groups, 0) AS duplicate_id_groups,
         CAST(CASE WHEN dayofweek(b.load_timestamp) IN (0, 6) THEN -20001
              WHEN hour(b.load_timestamp) < 8 OR hour(b.load_timestamp) > 18 THEN -20002
              WHEN b.load_timestamp < TIMESTAMP '2024-01-01 09:00:00' THEN -20003
              WHEN b.load_timestamp > TIMESTAMP '2024-01-04 09:00:00' THEN -20004 END AS INTEGER) AS date_error
  FROM b LEFT JOIN d ON b.load_timestamp IS NOT DISTINCT FROM d.load_timestamp
)
SELECT load_timestamp, staged_rows, date_error, rows_missing_fields, CAST(duplicate_id_groups AS BIGINT) AS duplicate_id_groups,
       invalid_rows, date_error IS NULL AND invalid_rows = 0 AS ready
FROM e
