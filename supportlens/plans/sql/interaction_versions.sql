WITH d AS (SELECT DISTINCT * FROM interactions), g AS (
    SELECT interaction_id, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM d GROUP BY 1 HAVING count(*) >= 2
), o AS (
    SELECT d.*, row_number() OVER (PARTITION BY d.interaction_id ORDER BY loaded_at, agent_company NULLS FIRST, agent_id NULLS FIRST,
        classification_product NULLS FIRST, created_at NULLS FIRST, interaction_channel NULLS FIRST,
        interaction_handling_time NULLS FIRST, interaction_response_time NULLS FIRST, is_resolving_interaction NULLS FIRST,
        mcc_group NULLS FIRST, merchant_code NULLS FIRST, merchant_country NULLS FIRST) AS a,
        row_number() OVER (PARTITION BY d.interaction_id ORDER BY loaded_at DESC, agent_company DESC NULLS LAST, agent_id DESC NULLS LAST,
        classification_product DESC NULLS LAST, created_at DESC NULLS LAST, interaction_channel DESC NULLS LAST,
        interaction_handling_time DESC NULLS LAST, interaction_response_time DESC NULLS LAST, is_resolving_interaction DESC NULLS LAST,
        mcc_group DESC NULLS LAST, merchant_code DESC NULLS LAST, merchant_country DESC NULLS LAST) AS z
    FROM d JOIN g USING (interaction_id)
), p AS (
    SELECT x.interaction_id,
      list_filter([
        CASE WHEN x.agent_company IS DISTINCT FROM y.agent_company THEN 'agent_company' END,
        CASE WHEN x.agent_id IS DISTINCT FROM y.agent_id THEN 'agent_id' END,
        CASE WHEN x.classification_product IS DISTINCT FROM y.classification_product THEN 'classification_product' END,
        CASE WHEN x.created_at IS DISTINCT FROM y.created_at THEN 'created_at' END,
        CASE WHEN x.interaction_channel IS DISTINCT FROM y.interaction_channel THEN 'interaction_channel' END,
        CASE WHEN x.interaction_handling_time IS DISTINCT FROM y.interaction_handling_time THEN 'interaction_handling_time' END,
        CASE WHEN x.interaction_response_time IS DISTINCT FROM y.interaction_response_time THEN 'interaction_response_time' END,
        CASE WHEN x.is_resolving_interaction IS DISTINCT FROM y.is_resolving_interaction THEN 'is_resolving_interaction' END,
        CASE WHEN x.mcc_group IS DISTINCT FROM y.mcc_group THEN 'mcc_group' END,
        CASE WHEN x.merchant_code IS DISTINCT FROM y.merchant_code THEN 'merchant_code' END,
        CASE WHEN x.merchant_country IS DISTINCT FROM y.merchant_country THEN 'merchant_country' END
      ], lambda v: v IS NOT NULL) AS changed_fields
    FROM o x JOIN o y ON x.interaction_id = y.interaction_id AND x.a = 1 AND y.z = 1
)
SELECT g.interaction_id, versions, first_loaded_at, last_loaded_at, changed_fields FROM g JOIN p USING (interaction_id)
