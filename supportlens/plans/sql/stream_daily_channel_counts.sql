WITH a AS (
    SELECT CAST(created_at AS DATE) AS day, interaction_channel, interaction_id,
           bool_or(epoch_us(loaded_at) - epoch_us(CAST(CAST(created_at AS DATE) + 1 AS TIMESTAMP)) <= 172800000000) AS on_time
    FROM interactions GROUP BY 1, 2, 3
)
SELECT day, interaction_channel, count(*) FILTER (WHERE on_time) AS contacts, count(*) FILTER (WHERE NOT on_time) AS late_only
FROM a GROUP BY 1, 2
