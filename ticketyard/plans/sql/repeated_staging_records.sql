-- Records staged more than once, identical in every field.
SELECT unique_id, channel_name, category, sub_category, customer_remarks, order_id, order_date_time, issue_reported_at,
       issue_responded, survey_response_date, customer_city, product_category, item_price, connected_handling_time,
       agent_name, supervisor, manager, tenure_bucket, agent_shift, csat_score, row_number, load_timestamp,
       CAST(count(*) AS BIGINT) AS copies
FROM support_raw GROUP BY ALL HAVING count(*) > 1
