-- Load-window error code per staging batch, checked against 2024-01-01 09:00:00.
SELECT load_timestamp,
       CAST(CASE WHEN dayofweek(load_timestamp) IN (0, 6) THEN -20001
            WHEN hour(load_timestamp) < 8 OR hour(load_timestamp) > 18 THEN -20002
            WHEN load_timestamp < TIMESTAMP '2024-01-01 09:00:00' THEN -20003
            WHEN load_timestamp > TIMESTAMP '2024-01-04 09:00:00' THEN -20004 END AS INTEGER) AS error_code
FROM (SELECT DISTINCT load_timestamp FROM support_raw)
