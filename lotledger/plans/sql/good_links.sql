-- The links whose download succeeded.
SELECT
    l.*, page_kind,
    regexp_extract(l.url, '[^/]*$') AS file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM extract_table_links AS l
JOIN url_answers USING (url)
JOIN listing_pages USING (page_id)
WHERE status = 200 AND content IS NOT NULL
