WITH t AS (
    SELECT locale, length(regexp_replace(comment, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS n FROM csat_responses
)
SELECT locale, count(*) AS responses, count(*) FILTER (WHERE n > 0) AS with_comment,
       avg(n) FILTER (WHERE n > 0) AS mean_comment_chars, CAST(max(n) FILTER (WHERE n > 0) AS BIGINT) AS max_comment_chars
FROM t GROUP BY 1
