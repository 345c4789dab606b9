SELECT
    url, link_count, status, error,
    octet_length(content) AS size_bytes,
    CASE
        WHEN response_id IS NULL THEN 'unanswered'
        WHEN status IS NULL THEN 'transport_error'
        WHEN status = 200 AND content IS NOT NULL THEN 'ok'
        ELSE 'http_error'
    END AS outcome
FROM (SELECT url, count(*) AS link_count FROM extract_table_links GROUP BY url)
LEFT JOIN url_answers USING (url)
