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
anchors AS (SELECT * FROM seq WHERE is_resolving_interaction),
per_agent AS (
    SELECT agent_company, agent_id, count(*) AS resolutions,
           count(*) FILTER (WHERE gap IS NULL OR gap > 7) AS held_7d
    FROM anchors GROUP BY 1, 2
),
w AS (
    SELECT *, held_7d::DOUBLE / resolutions AS p, 1.96 * 1.96 AS z2 FROM per_agent
),
ci AS (
    SELECT agent_company, agent_id, resolutions, held_7d, held_7d::DOUBLE / resolutions AS hold_rate,
           CASE WHEN held_7d = 0 THEN 0.0 ELSE
           (p + z2 / (2.0 * resolutions) - 1.96 * sqrt(p * (1.0 - p) / resolutions + z2 / (4.0 * resolutions * resolutions)))
               / (1.0 + z2 / resolutions) END AS ci_low,
           CASE WHEN held_7d = resolutions THEN 1.0 ELSE
           (p + z2 / (2.0 * resolutions) + 1.96 * sqrt(p * (1.0 - p) / resolutions + z2 / (4.0 * resolutions * resolutions)))
               / (1.0 + z2 / resolutions) END AS ci_high
    FROM w
)
SELECT *, dense_rank() OVER (PARTITION BY agent_company ORDER BY ci_low DESC) AS rank FROM ci
