-- uses: readable_pages
WITH RECURSIVE addresses AS (
    SELECT listing_id, page_url, doc ->> '$.result.nextPage' AS next_url,
           json_array_length(doc, '$.result.elements')::BIGINT AS entries
    FROM readable_pages
    QUALIFY row_number() OVER (PARTITION BY listing_id, page_url ORDER BY page_id DESC) = 1
), walk AS (
    SELECT listing_id, min(page_url) FILTER (NOT contains(page_url, '?')) AS next_url,
           []::VARCHAR[] AS visited, 0::BIGINT AS entries
    FROM catalog_pages
    GROUP BY listing_id
    UNION ALL
    SELECT w.listing_id, a.next_url, list_append(w.visited, a.page_url), w.entries + a.entries
    FROM walk w JOIN addresses a ON a.listing_id = w.listing_id AND a.page_url = w.next_url
    WHERE NOT list_contains(w.visited, a.page_url)
)
SELECT listing_id,
       CASE WHEN next_url IS NULL AND len(visited) > 0 THEN 'complete'
            WHEN list_contains(visited, next_url) THEN 'loop'
            ELSE 'broken' END AS ending,
       len(visited) AS pages, entries,
       (SELECT count(*) FROM addresses a WHERE a.listing_id = walk.listing_id) - len(visited) AS unreached
FROM walk
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY len(visited) DESC) = 1
