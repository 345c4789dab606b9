WITH good AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS is_new
    FROM http_responses
    WHERE status = 200 AND content IS NOT NULL
)
SELECT
    url,
    count(*) AS downloads,
    count(*) FILTER (is_new) AS versions,
    max(fetched_at) FILTER (is_new) AS changed_at,
    octet_length(last(content ORDER BY fetched_at, response_id)) AS size_bytes,
    sha256(last(content ORDER BY fetched_at, response_id)) AS sha256
FROM good
GROUP BY url
