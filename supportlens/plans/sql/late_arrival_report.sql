WITH d AS (SELECT DISTINCT * FROM interactions), l AS (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month, epoch_us(loaded_at) - epoch_us(created_at) AS lag_us FROM d
)
SELECT month, interaction_channel, count(*) AS rows, count(*) FILTER (WHERE lag_us > 172800000000) AS late_rows,
       (count(*) FILTER (WHERE lag_us > 172800000000))::DOUBLE / count(*) AS late_share,
       CAST(max(floor(lag_us / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM l GROUP BY 1, 2
