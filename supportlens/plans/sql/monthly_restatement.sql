WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS month FROM interactions
), cuts AS (
    SELECT month, k AS days_after, month + INTERVAL 1 MONTH + k * INTERVAL 1 DAY AS cut FROM months, (VALUES (0), (7), (14), (30), (60)) AS v(k)
    UNION ALL SELECT month, NULL, TIMESTAMP '9999-01-01' FROM months
), known AS (
    SELECT * FROM (
        SELECT c.month, c.days_after, i.*, row_number() OVER (
            PARTITION BY c.month, c.days_after, interaction_id
            ORDER BY loaded_at DESC, merchant_code DESC NULLS LAST, classification_product DESC NULLS LAST,
                     created_at DESC NULLS LAST, is_resolving_interaction DESC NULLS LAST
        ) AS rn
        FROM cuts c JOIN interactions i ON i.loaded_at < c.cut
    ) WHERE rn = 1 AND CAST(date_trunc('month', created_at) AS DATE) = month
), seq AS (
    SELECT *, lead(CAST(created_at AS DATE)) OVER (
        PARTITION BY month, days_after, merchant_code, classification_product ORDER BY CAST(created_at AS DATE), interaction_id
    ) - CAST(created_at AS DATE) AS gap FROM known
), f AS (
    SELECT month, days_after, count(*) AS contacts, count(*) FILTER (is_resolving_interaction) AS resolving_contacts,
           count(*) FILTER (is_resolving_interaction AND gap <= 7) AS recontacted_7d
    FROM seq GROUP BY ALL
)
SELECT t.month, k AS days_after, coalesce(f.contacts, 0) AS contacts, coalesce(f.resolving_contacts, 0) AS resolving_contacts,
       coalesce(f.recontacted_7d, 0) AS recontacted_7d, f.recontacted_7d / nullif(f.resolving_contacts, 0) AS recontact_rate_7d,
       t.contacts AS final_contacts, t.recontacted_7d / nullif(t.resolving_contacts, 0) AS final_rate_7d
FROM f t CROSS JOIN (VALUES (0), (7), (14), (30), (60)) AS v(k)
LEFT JOIN f ON f.month = t.month AND f.days_after = k
WHERE t.days_after IS NULL
