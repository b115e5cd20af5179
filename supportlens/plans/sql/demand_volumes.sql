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
), d AS (SELECT * FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01'), long AS (
    SELECT 'interaction_channel' AS dimension, interaction_channel AS value, merchant_code FROM d
    UNION ALL SELECT 'merchant_country', merchant_country, merchant_code FROM d
    UNION ALL SELECT 'agent_company', agent_company, merchant_code FROM d
    UNION ALL SELECT 'classification_product', classification_product, merchant_code FROM d
)
SELECT dimension, value, count(*) AS contacts, count(DISTINCT merchant_code) AS merchants,
       count(*)::DOUBLE / NULLIF(count(DISTINCT merchant_code), 0) AS contacts_per_merchant
FROM long GROUP BY 1, 2
