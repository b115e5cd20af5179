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
), v AS (SELECT * FROM c WHERE interaction_handling_time IS NOT NULL), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, interaction_channel ORDER BY interaction_handling_time) AS r,
           count(*) OVER (PARTITION BY month, interaction_channel) AS n FROM v
)
SELECT month, interaction_channel, any_value(n) AS measured,
       min(interaction_handling_time) FILTER (WHERE r >= CAST(ceil(0.95 * n) AS BIGINT)) AS p95_handling_time
FROM ranked GROUP BY 1, 2
