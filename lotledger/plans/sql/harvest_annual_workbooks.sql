SELECT 'raw/' || file_name AS path, url, size_bytes, sha256
FROM good_links
WHERE page_kind = 'annual' AND table_idx >= 1
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY page_id DESC, table_idx DESC, link_idx DESC) = 1
