SELECT r.* FROM csat_responses r
WHERE coalesce(r.csat_score BETWEEN 1 AND 5, true) AND coalesce(r.nps_score BETWEEN 0 AND 10, true)
  AND r.interaction_id IN (SELECT interaction_id FROM interactions)
