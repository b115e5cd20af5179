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
), ids AS (SELECT DISTINCT interaction_id AS id FROM interactions),
kept AS (
    SELECT DISTINCT interaction_id AS a, original_interaction_id AS b FROM followup_links
    WHERE interaction_id <> original_interaction_id
      AND interaction_id IN (SELECT id FROM ids) AND original_interaction_id IN (SELECT id FROM ids)
), e AS (SELECT a AS u, b AS v FROM kept UNION SELECT b, a FROM kept),
reach(node, other) AS (
    SELECT u, u FROM e
    UNION
    SELECT r.node, e.v FROM reach r JOIN e ON e.u = r.other
),
comp AS (SELECT node AS interaction_id, min(other) AS case_id FROM reach GROUP BY 1)
SELECT case_id, count(*) AS contacts, min(c.created_at) AS first_created_at, max(c.created_at) AS last_created_at,
       count(DISTINCT c.interaction_channel) AS channels_used, count(DISTINCT c.merchant_code) AS merchants,
       coalesce(sum(c.interaction_handling_time), 0) AS total_handling_sec
FROM comp JOIN c USING (interaction_id) GROUP BY 1
