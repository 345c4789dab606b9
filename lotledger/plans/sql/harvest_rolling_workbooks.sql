SELECT 'raw/rolling_sales/' || file_name AS path, url, size_bytes, sha256
FROM good_links
WHERE page_kind = 'rolling' AND table_idx = 0 AND contains(href, '.xlsx')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY page_id DESC, link_idx DESC) = 1
