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
    SELECT *, lead(day) OVER (PARTITION BY month, merchant_code, classification_product ORDER BY day, interaction_id) - day AS gap FROM c
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, interaction_channel ORDER BY interaction_handling_time) AS r,
           count(*) OVER (PARTITION BY month, interaction_channel) AS n
    FROM seq WHERE interaction_handling_time IS NOT NULL AND interaction_channel IS NOT NULL
), caps AS (
    SELECT month, interaction_channel, min(interaction_handling_time) FILTER (WHERE r >= CAST(ceil(0.95 * n) AS BIGINT)) AS cap FROM ranked GROUP BY ALL
), priced AS (
    SELECT seq.*, CASE WHEN interaction_handling_time IS NOT NULL AND cap IS NOT NULL THEN
        least(interaction_handling_time, cap) / 3600.0 / CASE WHEN seq.interaction_channel = 'chat' THEN 3.0 ELSE 1.0 END END AS hours
    FROM seq LEFT JOIN caps ON seq.month = caps.month AND seq.interaction_channel = caps.interaction_channel
), s AS (
    SELECT month, merchant_country, interaction_channel, agent_company, classification_product, count(*) AS contacts,
           count(*) FILTER (is_resolving_interaction) AS resolving_contacts, count(*) FILTER (is_resolving_interaction AND gap <= 7) AS recontacted_7d,
           count(hours) AS measured_contacts, coalesce(sum(hours), 0) AS eff_agent_hours
    FROM priced GROUP BY ALL
)
SELECT *, eff_agent_hours * 500000 / nullif(sum(eff_agent_hours) OVER (PARTITION BY month), 0) AS allocated_cost FROM s
