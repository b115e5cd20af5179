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
    SELECT *, row_number() OVER (PARTITION BY month, interaction_channel ORDER BY interaction_handling_time) AS r,
           count(*) OVER (PARTITION BY month, interaction_channel) AS n
    FROM meas
), caps AS (
    SELECT month, interaction_channel, min(interaction_handling_time) FILTER (WHERE r >= CAST(ceil(0.95 * n) AS BIGINT)) AS cap FROM ranked GROUP BY month, interaction_channel
), ch AS (
    SELECT m.month, m.interaction_channel, count(*) AS interactions,
           sum(least(m.interaction_handling_time, k.cap)) AS total_handling_sec,
           avg(least(m.interaction_handling_time, k.cap)) AS avg_handling_sec
    FROM meas m JOIN caps k USING (month, interaction_channel) GROUP BY 1, 2
), tried AS (
    SELECT ch.*, v.assumed_concurrency FROM ch CROSS JOIN (VALUES (1.0), (2.0), (3.0), (4.0), (5.0)) AS v(assumed_concurrency)
), h AS (
    SELECT *, total_handling_sec / 3600.0 / CASE WHEN interaction_channel = 'chat' THEN assumed_concurrency ELSE 1.0 END AS eff_agent_hours FROM tried
), s AS (SELECT *, eff_agent_hours / NULLIF(sum(eff_agent_hours) OVER (PARTITION BY month, assumed_concurrency), 0) AS share_of_eff_hours FROM h)
SELECT month, assumed_concurrency::DOUBLE AS assumed_concurrency, interaction_channel, interactions, total_handling_sec, eff_agent_hours,
       share_of_eff_hours, share_of_eff_hours * 500000 AS allocated_cost, share_of_eff_hours * 500000 / interactions AS cost_per_interaction
FROM s
