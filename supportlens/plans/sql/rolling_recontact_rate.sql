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
    FROM c 
),
anchors AS (SELECT * FROM seq WHERE is_resolving_interaction), d AS (
    SELECT DISTINCT interaction_channel, day FROM anchors
)
SELECT d.interaction_channel, d.day, count(*) AS anchors, count(*) FILTER (WHERE a.gap <= 7) AS recontacted_7d,
       (count(*) FILTER (WHERE a.gap <= 7))::DOUBLE / count(*) AS rate_7d
FROM d JOIN anchors a ON a.interaction_channel IS NOT DISTINCT FROM d.interaction_channel
     AND a.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY 1, 2
