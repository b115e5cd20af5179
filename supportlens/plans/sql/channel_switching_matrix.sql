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
), s AS (
    SELECT *, lead(day) OVER w AS next_day, lead(interaction_channel) OVER w AS next_channel
    FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01'
    WINDOW w AS (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id)
), b AS (
    SELECT interaction_channel AS from_channel, next_channel AS to_channel FROM s
    WHERE is_resolving_interaction AND date_diff('day', day, next_day) <= 7
), g AS (SELECT from_channel, to_channel, count(*) AS recontacts FROM b GROUP BY 1, 2)
SELECT *, recontacts::DOUBLE / sum(recontacts) OVER (PARTITION BY from_channel) AS share_of_from FROM g
