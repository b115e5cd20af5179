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
m AS (
    SELECT agent_company, agent_id, interaction_handling_time AS v FROM c
    WHERE month = DATE '2024-12-01' AND interaction_handling_time IS NOT NULL
),
a AS (
    SELECT *, row_number() OVER (PARTITION BY agent_company, agent_id ORDER BY v) AS rn,
           count(*) OVER (PARTITION BY agent_company, agent_id) AS n,
           row_number() OVER (PARTITION BY agent_company ORDER BY v) AS prn,
           count(*) OVER (PARTITION BY agent_company) AS pn
    FROM m
),
p AS (
    SELECT agent_company,
           min(v) FILTER (WHERE prn = ceil(0.5 * pn)) AS provider_median_sec,
           min(v) FILTER (WHERE prn = ceil(0.95 * pn)) AS provider_p95_sec
    FROM a GROUP BY agent_company
),
g AS (
    SELECT agent_company, agent_id, count(*) AS contacts_measured,
           min(v) FILTER (WHERE rn = ceil(0.5 * n)) AS median_handling_sec,
           min(v) FILTER (WHERE rn = ceil(0.95 * n)) AS p95_handling_sec
    FROM a GROUP BY agent_company, agent_id
)
SELECT g.*, p.provider_median_sec, p.provider_p95_sec,
       CASE WHEN p.provider_p95_sec = 0 THEN NULL ELSE g.p95_handling_sec / p.provider_p95_sec END AS p95_vs_provider
FROM g JOIN p ON g.agent_company IS NOT DISTINCT FROM p.agent_company
