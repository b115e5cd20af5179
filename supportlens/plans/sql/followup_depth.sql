WITH RECURSIVE ids AS (SELECT DISTINCT interaction_id AS id FROM interactions),
kept AS (
    SELECT DISTINCT interaction_id AS a, original_interaction_id AS b FROM followup_links
    WHERE interaction_id <> original_interaction_id
      AND interaction_id IN (SELECT id FROM ids) AND original_interaction_id IN (SELECT id FROM ids)
),
nodes AS (SELECT a AS n FROM kept UNION SELECT b FROM kept),
roots AS (SELECT n FROM nodes WHERE n NOT IN (SELECT a FROM kept)),
bfs(node, depth) AS (
    SELECT n, 0 FROM roots
    UNION
    SELECT k.a, b.depth + 1 FROM bfs b JOIN kept k ON k.b = b.node WHERE b.depth < (SELECT count(*) FROM nodes)
),
d AS (SELECT node, min(depth) AS depth FROM bfs GROUP BY 1)
SELECT n AS interaction_id, CAST(d.depth AS BIGINT) AS depth FROM nodes LEFT JOIN d ON d.node = nodes.n
