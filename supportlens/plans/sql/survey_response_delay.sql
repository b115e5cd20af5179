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
d AS (
    SELECT c.month, c.interaction_channel, CAST(trunc((epoch_us(r.submitted_at) - epoch_us(c.created_at)) / 1000000.0) AS BIGINT) AS delay
    FROM csat_responses r JOIN c USING (interaction_id)
    WHERE r.submitted_at IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, interaction_channel ORDER BY delay) AS rn,
           count(*) OVER (PARTITION BY month, interaction_channel) AS n
    FROM d
)
SELECT month, interaction_channel, count(*) AS responses,
       min(delay) FILTER (WHERE rn = ceil(0.5 * n)) / 3600.0 AS median_delay_hours,
       min(delay) FILTER (WHERE rn = ceil(0.95 * n)) / 3600.0 AS p95_delay_hours,
       count(*) FILTER (WHERE delay < 0) AS before_contact,
       (count(*) FILTER (WHERE delay BETWEEN 0 AND 7 * 86400))::DOUBLE / count(*) AS answered_within_share
FROM ranked GROUP BY month, interaction_channel
