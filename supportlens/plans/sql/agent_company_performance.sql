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
), seq AS (
    SELECT *, lead(day) OVER (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id) AS next_day,
           date_diff('day', day, lead(day) OVER (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id)) AS gap
    FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01'
),
anchors AS (SELECT * FROM seq WHERE is_resolving_interaction), rates AS (
    SELECT agent_company, count(*) AS resolving_interactions,
           count(*) FILTER (WHERE gap <= 7) AS resolving_with_recontact_7d,
           (count(*) FILTER (WHERE gap <= 7))::DOUBLE / count(*) AS recontact_rate_7d
    FROM anchors GROUP BY agent_company
)
SELECT *, dense_rank() OVER (ORDER BY recontact_rate_7d) AS rank FROM rates
