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
), b AS (SELECT * FROM c WHERE merchant_code IS NOT NULL),
cn AS (
    SELECT merchant_code, merchant_country, count(*) AS n,
           row_number() OVER (PARTITION BY merchant_code ORDER BY count(*) DESC, merchant_country) AS rn
    FROM b WHERE merchant_country IS NOT NULL GROUP BY 1, 2
), mc AS (
    SELECT merchant_code, mcc_group, count(*) AS n,
           row_number() OVER (PARTITION BY merchant_code ORDER BY count(*) DESC, mcc_group) AS rn
    FROM b WHERE mcc_group IS NOT NULL GROUP BY 1, 2
)
SELECT b.merchant_code, count(*) AS contacts, min(day) AS first_day, max(day) AS last_day,
       any_value(cn.merchant_country) AS main_country, any_value(mc.mcc_group) AS main_mcc,
       count(DISTINCT b.merchant_country) AS countries_seen, count(DISTINCT b.mcc_group) AS mcc_seen
FROM b LEFT JOIN cn ON cn.merchant_code = b.merchant_code AND cn.rn = 1
       LEFT JOIN mc ON mc.merchant_code = b.merchant_code AND mc.rn = 1
GROUP BY 1
