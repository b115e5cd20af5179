-- Looks every ticket's latest event up anew for each day's end.
WITH events AS (
    SELECT DISTINCT ticket_id, event_at, event_type = 'solved' AS solved, agent_company
    FROM ticket_events
    WHERE event_type IN ('opened', 'contact', 'solved') AND ticket_id IS NOT NULL AND event_at IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(event_at)::date, max(event_at)::date, INTERVAL 1 DAY))::date AS day FROM events
),
latest AS (
    SELECT day, e.*
    FROM days JOIN events e ON e.event_at < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY day, ticket_id ORDER BY event_at DESC, solved DESC, agent_company DESC NULLS LAST) = 1
),
runs AS (
    SELECT ticket_id, event_at, min(event_at) OVER (PARTITION BY ticket_id, solves) AS since
    FROM (
        SELECT *, count(*) FILTER (solved) OVER (PARTITION BY ticket_id ORDER BY event_at, solved ROWS UNBOUNDED PRECEDING) AS solves
        FROM events
    )
    WHERE NOT solved
),
open_then AS (
    SELECT l.day, l.agent_company, max(r.since) AS since
    FROM latest l JOIN runs r USING (ticket_id, event_at)
    WHERE NOT l.solved
    GROUP BY l.day, l.ticket_id, l.agent_company
)
SELECT d.day, c.agent_company,
    count(o.day) AS open_tickets,
    count(o.day) FILTER (d.day + INTERVAL 1 DAY - o.since > INTERVAL 168 HOUR) AS open_over_7d
FROM days d
CROSS JOIN (SELECT DISTINCT agent_company FROM events) c
LEFT JOIN open_then o ON o.day = d.day AND o.agent_company IS NOT DISTINCT FROM c.agent_company
GROUP BY d.day, c.agent_company
ORDER BY d.day, c.agent_company
