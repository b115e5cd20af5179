WITH RECURSIVE cur AS (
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
    SELECT month, interaction_channel FROM c GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT merchant_code) <= 5
), shared AS (
    SELECT DISTINCT merchant_code FROM c JOIN g ON c.month = g.month AND c.interaction_channel IS NOT DISTINCT FROM g.interaction_channel
    WHERE merchant_code IS NOT NULL
), kept AS (
    SELECT DISTINCT interaction_id AS a, original_interaction_id AS b FROM followup_links
    WHERE interaction_id <> original_interaction_id
      AND interaction_id IN (SELECT interaction_id FROM c) AND original_interaction_id IN (SELECT interaction_id FROM c)
), e AS (SELECT a AS u, b AS v FROM kept UNION SELECT b, a FROM kept),
reach(node, other) AS (
    SELECT u, u FROM e
    UNION
    SELECT r.node, e.v FROM reach r JOIN e ON e.u = r.other
), real_codes AS (
    SELECT r.node, count(DISTINCT c.merchant_code) AS n, min(c.merchant_code) AS code
    FROM reach r JOIN c ON c.interaction_id = r.other
    WHERE c.merchant_code IS NOT NULL AND c.merchant_code NOT IN (SELECT merchant_code FROM shared) GROUP BY 1
)
SELECT c.interaction_id, c.merchant_code AS stored_code, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN code END AS recovered_code
FROM c LEFT JOIN real_codes ON node = c.interaction_id
WHERE c.merchant_code IS NULL OR c.merchant_code IN (SELECT merchant_code FROM shared)
