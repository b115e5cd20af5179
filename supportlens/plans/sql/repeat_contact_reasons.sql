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
), filed AS (
    SELECT DISTINCT t.ticket_id, c.interaction_id, c.created_at, trim(lower(c.classification_product), ' ') AS product
    FROM ticket_events t JOIN c USING (interaction_id)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY created_at, interaction_id) AS place FROM filed
), reasons AS (
    SELECT ticket_id, reason FROM (
        SELECT ticket_id, trim(lower(reason_code), ' ') AS reason,
               row_number() OVER (PARTITION BY ticket_id ORDER BY event_at DESC, trim(lower(reason_code), ' ')) AS place
        FROM ticket_events WHERE reason_code IS NOT NULL
    ) WHERE place = 1
), g AS (
    SELECT product AS classification_product, reason, count(*) AS repeat_contacts, count(DISTINCT ticket_id) AS tickets
    FROM numbered LEFT JOIN reasons USING (ticket_id) WHERE place > 1 GROUP BY ALL
)
SELECT *, repeat_contacts / sum(repeat_contacts) OVER (PARTITION BY classification_product) AS share,
       sum(repeat_contacts) OVER (PARTITION BY classification_product ORDER BY repeat_contacts DESC)
           / sum(repeat_contacts) OVER (PARTITION BY classification_product) AS cumulative_share
FROM g
