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
    SELECT * FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-15'
), seq AS (
    SELECT *,
           lead(day) OVER w AS day_2, lead(interaction_channel) OVER w AS channel_2,
           lead(day, 2) OVER w AS day_3, lead(interaction_channel, 2) OVER w AS channel_3
    FROM s
    WINDOW w AS (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id)
), runs AS (
    SELECT * FROM seq
    WHERE day < DATE '2025-01-01' AND date_diff('day', day, day_2) <= 7 AND date_diff('day', day_2, day_3) <= 7
), per_path AS (
    SELECT month, interaction_channel AS first_channel, channel_2 AS second_channel, channel_3 AS third_channel,
           count(*) AS paths, count(DISTINCT struct_pack(m := merchant_code, p := classification_product)) AS threads
    FROM runs GROUP BY 1, 2, 3, 4
)
SELECT *, paths::DOUBLE / sum(paths) OVER (PARTITION BY month) AS share_of_paths,
       dense_rank() OVER (PARTITION BY month ORDER BY paths DESC) AS rank
FROM per_path
