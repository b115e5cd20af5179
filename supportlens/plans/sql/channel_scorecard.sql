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
), d AS (SELECT * FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01'), seq AS (
    SELECT *, lead(day) OVER (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id) AS next_day,
           date_diff('day', day, lead(day) OVER (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id)) AS gap
    FROM d 
),
anchors AS (SELECT * FROM seq WHERE is_resolving_interaction),
meas AS (SELECT * FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01' AND interaction_handling_time IS NOT NULL AND interaction_channel IS NOT NULL), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY interaction_channel ORDER BY interaction_handling_time) AS r,
           count(*) OVER (PARTITION BY interaction_channel) AS n
    FROM meas
), caps AS (
    SELECT interaction_channel, min(interaction_handling_time) FILTER (WHERE r >= CAST(ceil(0.95 * n) AS BIGINT)) AS cap FROM ranked GROUP BY interaction_channel
), cost AS (
    SELECT m.interaction_channel, count(*) AS interactions,
           sum(least(m.interaction_handling_time, k.cap)) / 3600.0 / CASE WHEN m.interaction_channel = 'chat' THEN 3.0 ELSE 1.0 END AS hours
    FROM meas m JOIN caps k USING (interaction_channel) GROUP BY 1
), costs AS (SELECT interaction_channel, interactions, 500000 * hours / NULLIF(sum(hours) OVER (), 0) / interactions AS cost_per_interaction FROM cost),
dem AS (SELECT interaction_channel, count(*) AS contacts FROM d GROUP BY 1),
rt AS (SELECT interaction_channel, count(*) AS a, count(*) FILTER (WHERE gap <= 7) AS k FROM anchors GROUP BY 1),
card AS (
    SELECT dem.interaction_channel, dem.contacts, dem.contacts::DOUBLE / sum(dem.contacts) OVER () AS demand_share,
           rt.k::DOUBLE / rt.a AS rate_7d, costs.cost_per_interaction,
           (SELECT sum(k)::DOUBLE / sum(a) FROM rt) AS orate, (SELECT 500000.0 / sum(interactions) FROM costs) AS ocost
    FROM dem LEFT JOIN rt ON rt.interaction_channel IS NOT DISTINCT FROM dem.interaction_channel
             LEFT JOIN costs ON costs.interaction_channel IS NOT DISTINCT FROM dem.interaction_channel
)
SELECT interaction_channel, contacts, demand_share, rate_7d, cost_per_interaction,
  CASE WHEN rate_7d <= orate AND cost_per_interaction <= ocost AND demand_share >= 0.10 THEN 'favour'
       WHEN rate_7d > orate AND cost_per_interaction > ocost THEN 'redesign' ELSE 'monitor' END AS label
FROM card
