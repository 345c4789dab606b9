-- Of the entities in a link, this statement decodes only the one for the ampersand.
WITH tags AS (
    SELECT page_id, unnest(found) AS tag, generate_subscripts(found, 1) AS place
    FROM (
        SELECT
            page_id,
            regexp_extract_all(html, '(?is)<!--.*?-->|<script.*?</script>|</?[a-z](?:"[^"]*"|''[^'']*''|[^>])*>')
                AS found
        FROM listing_pages
    )
), nested AS (
    SELECT
        *,
        regexp_matches(tag, '(?i)^<table[\s>]')::INTEGER - regexp_matches(tag, '(?i)^</table[\s>]')::INTEGER AS step,
        sum(step) OVER (PARTITION BY page_id ORDER BY place) AS depth
    FROM tags
), page_tables AS (
    SELECT
        page_id,
        (row_number() OVER (PARTITION BY page_id ORDER BY place) - 1)::INTEGER AS table_idx,
        place AS opens,
        (SELECT min(e.place) FROM nested AS e WHERE e.page_id = s.page_id AND e.place > s.place AND e.depth < s.depth)
            AS closes
    FROM nested AS s
    WHERE step = 1
), anchors AS (
    SELECT
        page_id, place,
        replace(trim(regexp_extract(tag, '(?is)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1), '"'''), '&amp;', '&')
            AS href
    FROM tags
    WHERE regexp_matches(tag, '(?i)^<a\s')
)
SELECT
    page_id, table_idx,
    (row_number() OVER (PARTITION BY page_id, table_idx ORDER BY place) - 1)::INTEGER AS link_idx,
    href,
    if(regexp_matches(href, '^https?://'), href, 'https://deeds.example' || href) AS url
FROM page_tables
JOIN anchors USING (page_id)
WHERE place > opens AND (closes IS NULL OR place < closes) AND contains(href, '.xls')
