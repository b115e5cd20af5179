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
), p AS (
SELECT month, merchant_country, interaction_channel,
       count(*) AS total_interactions,
       count(DISTINCT merchant_code) AS distinct_merchants,
       count(DISTINCT classification_product) AS distinct_products,
       count(DISTINCT merchant_country) AS distinct_countries,
       count(DISTINCT interaction_channel) AS distinct_channels,
       count(DISTINCT agent_company) AS distinct_agent_companies,
       avg(CASE WHEN is_resolving_interaction THEN 1.0 ELSE 0.0 END) AS resolving_share,
       avg(CASE WHEN mcc_group IS NULL THEN 1.0 ELSE 0.0 END) AS mcc_null_share,
       avg(CASE WHEN interaction_response_time IS NULL THEN 1.0 ELSE 0.0 END) AS resp_time_null_share,
       avg(CASE WHEN interaction_handling_time IS NULL THEN 1.0 ELSE 0.0 END) AS handle_time_null_share
FROM (SELECT * FROM c WHERE interaction_channel = 'chat') GROUP BY 1, 2, 3
)
SELECT * FROM p WHERE handle_time_null_share <> 1
