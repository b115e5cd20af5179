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
anchors AS (SELECT * FROM seq WHERE is_resolving_interaction), ids AS (SELECT DISTINCT interaction_id AS id FROM interactions),
kept AS (
    SELECT DISTINCT interaction_id AS a, original_interaction_id AS b FROM followup_links
    WHERE interaction_id <> original_interaction_id
      AND interaction_id IN (SELECT id FROM ids) AND original_interaction_id IN (SELECT id FROM ids)
),
linked AS (
    SELECT DISTINCT an.interaction_id FROM anchors an JOIN kept k ON k.b = an.interaction_id JOIN c f ON f.interaction_id = k.a
    WHERE date_diff('day', an.day, f.day) BETWEEN 0 AND 7
), fl AS (
    SELECT an.interaction_channel, coalesce(an.gap <= 7, false) AS h, l.interaction_id IS NOT NULL AS l
    FROM anchors an LEFT JOIN linked l USING (interaction_id)
)
SELECT interaction_channel, count(*) AS anchors, count(*) FILTER (WHERE h) AS heuristic_positive,
       count(*) FILTER (WHERE l) AS linked_positive, count(*) FILTER (WHERE h AND l) AS both_positive,
       (count(*) FILTER (WHERE h AND l))::DOUBLE / NULLIF(count(*) FILTER (WHERE h), 0) AS link_precision,
       (count(*) FILTER (WHERE h AND l))::DOUBLE / NULLIF(count(*) FILTER (WHERE l), 0) AS link_recall
FROM fl GROUP BY 1
