-- Staged rows missing agent, channel, category or id.
SELECT CAST(count(*) FILTER (WHERE nullif(agent_name, '') IS NULL OR nullif(channel_name, '') IS NULL
       OR nullif(category, '') IS NULL OR nullif(unique_id, '') IS NULL) AS BIGINT) AS invalid_rows
FROM support_raw
