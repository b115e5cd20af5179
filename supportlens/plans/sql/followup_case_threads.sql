WITH RECURSIVE ids AS (SELECT DISTINCT interaction_id AS id FROM interactions),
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
SELECT interaction_id, case_id, count(*) OVER (PARTITION BY case_id) AS case_size FROM comp
