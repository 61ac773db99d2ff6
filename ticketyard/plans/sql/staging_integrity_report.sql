-- Rows missing agent, channel or category, plus repeated id groups.
WITH s AS (
  SELECT nullif(unique_id, '') AS uid, nullif(agent_name, '') AS ag, nullif(channel_name, '') AS ch, nullif(category, '') AS ca
  FROM support_raw
), m AS (
  SELECT CAST(count(*) FILTER (WHERE ag IS NULL OR ch IS NULL OR ca IS NULL) AS BIGINT) AS rows_missing_fields FROM s
), d AS (
  SELECT CAST(count(*) AS BIGINT) AS duplicate_id_groups FROM (SELECT uid FROM s GROUP BY uid HAVING count(*) > 1)
)
SELECT rows_missing_fields, duplicate_id_groups, rows_missing_fields + duplicate_id_groups AS total_issues FROM m, d
