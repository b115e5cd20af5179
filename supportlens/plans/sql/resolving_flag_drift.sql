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
), s AS (
    SELECT month, interaction_channel, avg(CASE WHEN is_resolving_interaction THEN 1.0 ELSE 0.0 END) AS resolving_share
    FROM c GROUP BY 1, 2
)
SELECT *, resolving_share - lag(resolving_share) OVER w AS change_from_prev,
       resolving_share - first_value(resolving_share) OVER w AS change_from_first
FROM s WINDOW w AS (PARTITION BY interaction_channel ORDER BY month)
