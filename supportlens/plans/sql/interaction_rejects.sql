SELECT DISTINCT interaction_id, loaded_at,
       CASE WHEN interaction_handling_time < 0 THEN 'negative_handling_time' ELSE 'negative_response_time' END AS reject_reason
FROM (SELECT DISTINCT * FROM interactions)
WHERE interaction_handling_time < 0 OR interaction_response_time < 0
