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
), ranked AS (
    SELECT interaction_channel, interaction_response_time AS v,
           row_number() OVER (PARTITION BY interaction_channel ORDER BY interaction_response_time NULLS LAST) AS r,
           count(interaction_response_time) OVER (PARTITION BY interaction_channel) AS n
    FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01'
)
SELECT interaction_channel, count(v) AS measured, avg(v) AS mean_response_sec,
       min(v) FILTER (WHERE r >= CAST(ceil(0.5 * n) AS BIGINT)) AS median_response_sec,
       min(v) FILTER (WHERE r >= CAST(ceil(0.95 * n) AS BIGINT)) AS p95_response_sec,
       (count(*) FILTER (WHERE v <= 120))::DOUBLE / NULLIF(count(v), 0) AS within_target_share
FROM ranked GROUP BY 1
