SELECT * FROM (VALUES
  ('null_interaction_id', (SELECT count(*) FROM interactions WHERE interaction_id IS NULL)),
  ('duplicate_interaction_id', (SELECT count(interaction_id) - count(DISTINCT interaction_id) FROM interactions)),
  ('channel_out_of_domain', (SELECT count(*) FROM interactions WHERE interaction_channel NOT IN ('email', 'call', 'chat'))),
  ('country_out_of_domain', (SELECT count(*) FROM interactions WHERE merchant_country NOT IN ('BE', 'CH', 'IE', 'NL'))),
  ('company_out_of_domain', (SELECT count(*) FROM interactions WHERE agent_company NOT IN ('COMPANY_1', 'COMPANY_2', 'COMPANY_3'))),
  ('negative_handling_time', (SELECT count(*) FROM interactions WHERE interaction_handling_time < 0)),
  ('negative_response_time', (SELECT count(*) FROM interactions WHERE interaction_response_time < 0))
) t(rule, violations)
