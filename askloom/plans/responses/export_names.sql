-- uses: distinct_records
WITH RECURSIVE naming AS (
    SELECT SurveyID, use_labels, []::VARCHAR[] AS given,
           list_transform(cells, lambda cell: if(cell = 'ResponseId', 'ResponseID', coalesce(cell, ''))) AS waiting
    FROM distinct_records
    WHERE record_no = 0
    UNION ALL
    SELECT SurveyID, use_labels,
           list_append(given, list_filter(
               [waiting[1]] || list_transform(range(1, len(given) + 1), lambda n: waiting[1] || '.' || n),
               lambda name: NOT list_contains(given, name))[1]),
           waiting[2:]
    FROM naming
    WHERE len(waiting) > 0
)
SELECT SurveyID, use_labels, (len(given) - 1)::INT AS column_no, given[-1] AS QRecode
FROM naming
WHERE len(given) > 0
