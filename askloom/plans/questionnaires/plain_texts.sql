-- uses: question_objects
-- The plain text of every value in any question.
WITH stripped AS (
    SELECT markup,
           regexp_replace(markup,
               '(?is)<!--.*?-->|<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>|<[a-z/][^>]*>', '',
               'g') AS visible
    FROM (SELECT DISTINCT t.value ->> '$' AS markup
          FROM question_objects, json_tree(question) t WHERE t.type != 'OBJECT')
), tokens AS (
    SELECT markup, token, place,
           CASE WHEN regexp_full_match(token, '&#[0-9]+;') THEN try_cast(token[3:-2] AS INT)
                WHEN regexp_full_match(token, '&#[xX][0-9a-fA-F]+;') THEN try_cast('0x' || token[4:-2] AS INT)
                WHEN regexp_full_match(token, '&\w+;') THEN ('{named_entities}'::JSON ->> token[2:-2])::INT END AS point
    FROM stripped, unnest(regexp_extract_all(visible, '&#?\w+;|&|[^&]+') || ['']) WITH ORDINALITY AS u(token, place)
)
SELECT markup,
       regexp_replace(
           string_agg(CASE WHEN point BETWEEN 1 AND 55295 OR point BETWEEN 57344 AND 1114111
                 THEN chr(point) ELSE token END,
                      '' ORDER BY place),
           '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS plain
FROM tokens
GROUP BY markup
