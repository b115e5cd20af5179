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
), g AS (
    SELECT month, interaction_channel, count(*) >= 30 AND count(DISTINCT merchant_code) <= 5 AS collapsed FROM c GROUP BY 1, 2
), m AS (
    SELECT month, count(*) AS rows,
           avg(CASE WHEN mcc_group IS NULL THEN 1.0 ELSE 0.0 END) AS mcc_null_share,
           avg(CASE WHEN interaction_response_time IS NULL THEN 1.0 ELSE 0.0 END) AS resp_time_null_share,
           avg(CASE WHEN interaction_handling_time IS NULL THEN 1.0 ELSE 0.0 END) AS handle_time_null_share,
           bool_or(interaction_channel = 'email') AND bool_or(interaction_channel = 'call') AND bool_or(interaction_channel = 'chat')
           AND bool_or(merchant_country = 'BE') AND bool_or(merchant_country = 'CH') AND bool_or(merchant_country = 'IE')
           AND bool_or(merchant_country = 'NL') AND bool_or(agent_company = 'COMPANY_1')
           AND bool_or(agent_company = 'COMPANY_2') AND bool_or(agent_company = 'COMPANY_3') AS all_present
    FROM c GROUP BY 1
), k AS (SELECT month, count(*) FILTER (WHERE collapsed) AS collapsed_channels FROM g GROUP BY 1)
SELECT m.month, rows, collapsed_channels, mcc_null_share, resp_time_null_share, handle_time_null_share,
       coalesce(all_present, false) AS all_present,
       collapsed_channels = 0 AND mcc_null_share <= 0.1 AND resp_time_null_share <= 0.1 AND handle_time_null_share <= 0.1
         AND coalesce(all_present, false) AS is_usable
FROM m JOIN k USING (month)
