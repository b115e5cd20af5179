WITH ids AS (SELECT DISTINCT interaction_id AS id FROM interactions), k AS (
    SELECT * FROM followup_links WHERE interaction_id <> original_interaction_id
      AND interaction_id IN (SELECT id FROM ids) AND original_interaction_id IN (SELECT id FROM ids)
), f AS (SELECT interaction_id, original_interaction_id, min(linked_at) AS linked_at FROM k GROUP BY 1, 2)
SELECT f.interaction_id, f.original_interaction_id, f.linked_at, min(k.link_source) AS link_source
FROM f JOIN k ON k.interaction_id = f.interaction_id AND k.original_interaction_id = f.original_interaction_id AND k.linked_at = f.linked_at
GROUP BY 1, 2, 3
