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
), answers AS (
    SELECT c.classification_product, split_part(r.locale, '-', 1) AS language, r.csat_score <= 2 AS low,
           list_distinct(regexp_extract_all(lower(r.comment), '[\p{L}\p{M}]+')) AS words
    FROM csat_responses r JOIN c USING (interaction_id) WHERE r.csat_score BETWEEN 1 AND 5 AND r.comment IS NOT NULL
), t AS (
    SELECT classification_product, language, count(*) FILTER (low) AS lows, count(*) FILTER (NOT low) AS others
    FROM answers WHERE len(words) > 0 GROUP BY ALL
), w AS (
    SELECT classification_product, language, word, count(*) FILTER (low) AS low_comments, count(*) FILTER (NOT low) AS other_comments
    FROM (SELECT classification_product, language, low, unnest(words) AS word FROM answers) GROUP BY ALL
)
SELECT w.*, (low_comments / nullif(lows, 0)) / nullif(other_comments / nullif(others, 0), 0) AS lift
FROM w JOIN t ON w.classification_product IS NOT DISTINCT FROM t.classification_product AND w.language IS NOT DISTINCT FROM t.language
