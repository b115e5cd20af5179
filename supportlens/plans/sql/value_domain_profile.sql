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
), l AS (
    SELECT 'interaction_channel' AS column_name, interaction_channel AS value FROM c
    UNION ALL SELECT 'merchant_country', merchant_country FROM c
    UNION ALL SELECT 'agent_company', agent_company FROM c
    UNION ALL SELECT 'classification_product', classification_product FROM c
    UNION ALL SELECT 'mcc_group', mcc_group FROM c
)
SELECT column_name, value, count(*) AS rows,
       lower(regexp_replace(value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS normalized,
       CASE column_name
         WHEN 'interaction_channel' THEN coalesce(value IN ('email', 'call', 'chat'), false)
         WHEN 'merchant_country' THEN coalesce(value IN ('BE', 'CH', 'IE', 'NL'), false)
         WHEN 'agent_company' THEN coalesce(value IN ('COMPANY_1', 'COMPANY_2', 'COMPANY_3'), false)
       END AS is_documented
FROM l GROUP BY 1, 2
