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
    SELECT interaction_channel, interaction_handling_time AS v,
           row_number() OVER (PARTITION BY interaction_channel ORDER BY interaction_handling_time NULLS LAST) AS r,
           count(interaction_handling_time) OVER (PARTITION BY interaction_channel) AS n
    FROM c
)
SELECT interaction_channel, avg(v) AS avg_handling_sec, min(v) AS ht_min,
       min(v) FILTER (WHERE r >= CAST(ceil(0.2 * n) AS BIGINT)) AS ht_p20,
       min(v) FILTER (WHERE r >= CAST(ceil(0.4 * n) AS BIGINT)) AS ht_p40,
       min(v) FILTER (WHERE r >= CAST(ceil(0.6 * n) AS BIGINT)) AS ht_p60,
       min(v) FILTER (WHERE r >= CAST(ceil(0.8 * n) AS BIGINT)) AS ht_p80,
       max(v) AS ht_max
FROM ranked GROUP BY 1
