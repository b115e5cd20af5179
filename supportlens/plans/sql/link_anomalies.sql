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
), p AS (SELECT DISTINCT interaction_id AS a, original_interaction_id AS b FROM followup_links),
e AS (
    SELECT p.*, ca.interaction_id IS NOT NULL AS ak, cb.interaction_id IS NOT NULL AS bk, ca.merchant_code AS am, cb.merchant_code AS bm,
           EXISTS (SELECT 1 FROM p q WHERE q.a = p.b AND q.b = p.a) AS rev
    FROM p LEFT JOIN cur ca ON ca.interaction_id = p.a LEFT JOIN cur cb ON cb.interaction_id = p.b
)
SELECT 'extra_copy' AS anomaly, (SELECT count(*) FROM followup_links) - (SELECT count(*) FROM (SELECT DISTINCT * FROM followup_links)) AS rows
UNION ALL SELECT 'self_link', count(*) FROM e WHERE a = b
UNION ALL SELECT 'unknown_end', count(*) FROM e WHERE NOT ak OR NOT bk
UNION ALL SELECT 'cross_merchant', count(*) FROM e WHERE ak AND bk AND am <> bm
UNION ALL SELECT 'reversed_pair', count(*) FROM e WHERE rev
