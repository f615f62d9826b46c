"""DuckDB reference queries for cross-checking the results of selected corpus jobs."""

_WORDS_SQL = r"SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

BASE_COUNTS_SQL = rf"""
WITH split AS ({_WORDS_SQL}
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 7]) AS uses
    FROM split, unnest(range(1, len(words) - 6)) AS starts(start)
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM windows, unnest(range(start, start + 8)) AS places(place)
    WHERE uses > 1 GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(coalesce(text, ''), chr(10)),
                          lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""

REPEAT_REMOVALS_SQL = f"""
WITH split AS ({_WORDS_SQL}
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split
), windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

PAGE_CAPTURES_SQL = r"""
WITH grouped AS (
    SELECT page_id, url, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id,
           unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(1, 160, 5),
           lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[place:place + 4])::INT + 1]
       ), '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to,
       coalesce(nullif(regexp_replace(url, '[\x00-\x20\x7F]', '%20', 'g'), ''), 'about:blank') AS url,
       true AS digest_matches
FROM grouped
"""
