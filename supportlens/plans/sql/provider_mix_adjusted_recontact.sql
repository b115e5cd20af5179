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
), m AS (SELECT * FROM c WHERE month = DATE '2024-12-01'), seq AS (
    SELECT *, lead(day) OVER w - day AS gap, day - lag(day) OVER w AS since, lag(is_resolving_interaction) OVER w AS after_resolving
    FROM m WINDOW w AS (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id)
), a AS (
    SELECT agent_company, coalesce(gap <= 7, false) AS back,
           avg(CASE WHEN gap <= 7 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY merchant_country, interaction_channel, classification_product) AS expected
    FROM seq WHERE is_resolving_interaction
)
SELECT agent_company, count(*) AS anchors, count(*) FILTER (back) AS recontacted_7d, sum(expected) AS expected_7d,
       count(*) FILTER (back) / nullif(sum(expected), 0) AS ratio
FROM a GROUP BY 1
