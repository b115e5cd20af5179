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
),
m AS (
    SELECT month, count(*) AS month_rows FROM c GROUP BY 1
),
k AS (
    SELECT month, merchant_code, count(*) AS contacts_estimate FROM c WHERE merchant_code IS NOT NULL GROUP BY 1, 2
)
SELECT k.month, k.merchant_code, k.contacts_estimate, m.month_rows
FROM k JOIN m USING (month)
WHERE k.contacts_estimate > 0.01 * m.month_rows
