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
)
SELECT agent_id, day, count(*) AS contacts, coalesce(sum(interaction_handling_time), 0) AS handled_sec,
       coalesce(sum(interaction_handling_time / 3600.0 / CASE WHEN interaction_channel = 'chat' THEN 3.0 ELSE 1.0 END), 0) AS eff_hours
FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01' GROUP BY 1, 2
