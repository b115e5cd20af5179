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
    SELECT merchant_code, mcc_group, created_at, interaction_id,
           lag(mcc_group) OVER (PARTITION BY merchant_code ORDER BY created_at, interaction_id) AS prev
    FROM c WHERE merchant_code IS NOT NULL AND mcc_group IS NOT NULL
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> mcc_group THEN 1 ELSE 0 END)
                OVER (PARTITION BY merchant_code ORDER BY created_at, interaction_id ROWS UNBOUNDED PRECEDING) AS run
    FROM b
), r AS (
    SELECT merchant_code, run, any_value(mcc_group) AS mcc_group, arg_min(created_at, (created_at, interaction_id)) AS valid_from,
           count(*) AS contacts
    FROM s GROUP BY 1, 2
)
SELECT merchant_code, mcc_group, valid_from,
       lead(valid_from) OVER (PARTITION BY merchant_code ORDER BY run) AS valid_to, contacts
FROM r
