SELECT listing_id, page_id, page_url, fetched_at, doc
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM catalog_pages)
WHERE json_type(doc, '$.result.elements') = 'ARRAY'
