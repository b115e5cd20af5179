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
), seq AS (
    SELECT *, lead(day) OVER (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id) AS next_day,
           date_diff('day', day, lead(day) OVER (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id)) AS gap
    FROM c WHERE day >= DATE '2024-12-01' AND day < DATE '2025-01-01'
),
anchors AS (SELECT month, is_resolving_interaction, CASE WHEN is_resolving_interaction THEN gap END AS gap FROM seq), cu AS (
    SELECT month, t.threshold_days,
           (count(*) FILTER (WHERE gap <= t.threshold_days))::DOUBLE / NULLIF(count(gap), 0) AS pct_recontact_within
    FROM anchors, (VALUES (1), (3), (7), (10), (14), (30)) t(threshold_days)
    GROUP BY 1, 2
), g AS (
    SELECT *, (lead(pct_recontact_within) OVER w - pct_recontact_within) / (lead(threshold_days) OVER w - threshold_days) AS daily_gain
    FROM cu WINDOW w AS (PARTITION BY month ORDER BY threshold_days)
), r AS (SELECT month, coalesce(min(threshold_days) FILTER (WHERE daily_gain < 0.02), 30) AS rec FROM g GROUP BY 1)
SELECT g.month, CAST(g.threshold_days AS INTEGER) AS threshold_days, g.pct_recontact_within, g.daily_gain,
       g.threshold_days = r.rec AS is_recommended
FROM g JOIN r USING (month)
