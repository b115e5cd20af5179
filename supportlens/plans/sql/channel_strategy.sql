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
m AS (
    SELECT * REPLACE (trim(lower(interaction_channel)) AS interaction_channel, trim(lower(classification_product)) AS classification_product),
           CAST(created_at AS DATE) AS day
    FROM cur WHERE date_trunc('month', created_at) = DATE '2024-12-01'
), seq AS (
    SELECT *, lead(day) OVER (PARTITION BY merchant_code, classification_product ORDER BY day, interaction_id) - day AS gap FROM m
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY interaction_channel ORDER BY interaction_handling_time) AS r,
           count(*) OVER (PARTITION BY interaction_channel) AS n
    FROM seq WHERE interaction_handling_time IS NOT NULL AND interaction_channel IS NOT NULL
), capped AS (
    SELECT *, min(interaction_handling_time) FILTER (WHERE r >= (95 * n + 99) // 100) OVER (PARTITION BY interaction_channel) AS cap FROM ranked
), priced AS (
    SELECT merchant_country, classification_product, interaction_channel, count(*) AS contacts,
           count(*) FILTER (is_resolving_interaction AND coalesce(gap > 7, true)) AS lasting,
           sum(least(interaction_handling_time, cap) / 3600.0 / CASE WHEN interaction_channel = 'chat' THEN 3.0 ELSE 1.0 END) AS hours
    FROM capped GROUP BY ALL
), costs AS (
    SELECT *, 500000 * hours / nullif(sum(hours) OVER (), 0) AS cost FROM priced
), rates AS (
    SELECT *, cost / nullif(lasting, 0) AS cost_per_lasting FROM costs
)
SELECT merchant_country, classification_product, interaction_channel, contacts, lasting, cost, cost_per_lasting,
       coalesce(cost_per_lasting = min(cost_per_lasting) OVER (PARTITION BY merchant_country, classification_product), false) AS is_cheapest
FROM rates
ORDER BY ALL
