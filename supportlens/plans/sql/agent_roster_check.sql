WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY interaction_id
            ORDER BY loaded_at DESC, merchant_code DESC NULLS LAST, agent_id DESC NULLS LAST,
                     agent_company DESC NULLS LAST, merchant_country DESC NULLS LAST, mcc_group DESC NULLS LAST,
                     interaction_channel DESC NULLS LAST, classification_product DESC NULLS LAST,
                     created_at DESC NULLS LAST, is_resolving_interaction DESC NULLS LAST,
                     interaction_response_time DESC NULLS LAST, interaction_handling_time DESC NULLS LAST
        ) AS rn
        FROM interactions
    ) WHERE rn = 1
),
c AS (
    SELECT *, CAST(created_at AS DATE) AS day, CAST(date_trunc('month', created_at) AS DATE) AS month FROM cur
), j AS (
    SELECT c.interaction_id, c.agent_id, c.agent_company, c.day, a.agent_id AS rid, a.agent_company AS rco, a.active_from, a.active_to
    FROM c LEFT JOIN agents a ON a.agent_id = c.agent_id WHERE c.agent_id IS NOT NULL
), f AS (
    SELECT interaction_id, agent_id,
      CASE WHEN rid IS NULL THEN 'unknown_agent'
           WHEN agent_company IS NULL OR agent_company <> rco THEN 'company_mismatch'
           WHEN day < active_from OR (active_to IS NOT NULL AND day > active_to) THEN 'inactive_agent' END AS issue
    FROM j
)
SELECT * FROM f WHERE issue IS NOT NULL
