WITH d AS (SELECT DISTINCT * FROM interactions),
f AS (SELECT interaction_id, min(loaded_at) AS first_loaded FROM d GROUP BY 1),
raw AS (SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows FROM interactions GROUP BY 1),
dd AS (
    SELECT CAST(d.loaded_at AS DATE) AS load_day, count(*) AS n, count(*) FILTER (WHERE d.loaded_at > f.first_loaded) AS corrections
    FROM d JOIN f USING (interaction_id) GROUP BY 1
)
SELECT load_day, rows, rows - n AS extra_copies, corrections FROM raw JOIN dd USING (load_day)
