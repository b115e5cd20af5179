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
), b AS (
    SELECT merchant_code, classification_product, created_at,
           lag(created_at) OVER (PARTITION BY merchant_code ORDER BY created_at) AS prev
    FROM c WHERE merchant_code IS NOT NULL
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 72 HOUR THEN 1 ELSE 0 END)
                OVER (PARTITION BY merchant_code ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sess
    FROM b
)
SELECT merchant_code, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS contacts,
       count(DISTINCT classification_product) AS products
FROM s GROUP BY merchant_code, sess
