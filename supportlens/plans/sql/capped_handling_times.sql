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
), meas AS (SELECT * FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01' AND interaction_handling_time IS NOT NULL AND interaction_channel IS NOT NULL), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY interaction_channel ORDER BY interaction_handling_time) AS r,
           count(*) OVER (PARTITION BY interaction_channel) AS n
    FROM meas
), caps AS (
    SELECT interaction_channel, min(interaction_handling_time) FILTER (WHERE r >= CAST(ceil(0.95 * n) AS BIGINT)) AS cap FROM ranked GROUP BY interaction_channel
)
SELECT m.interaction_id, m.interaction_channel, m.interaction_handling_time AS handling_time, k.cap AS p95_cap,
       least(m.interaction_handling_time, k.cap) AS handling_time_capped, m.interaction_handling_time > k.cap AS was_capped
FROM meas m JOIN caps k USING (interaction_channel)
