-- uses: column_map_join
WITH keyed AS (
    SELECT *,
           CASE WHEN TxtRespAnswer IS NOT NULL AND NumRespAnswer IS DISTINCT FROM TxtRespAnswer AND contains(QID, 'QID')
                     AND NOT (contains(QID, 'TEXT') OR contains(QID, '#') OR contains(QID, '-'))
                THEN QID || '-' || split_part(coalesce(NumRespAnswer, 'nan'), '.', 1)
                WHEN contains(QID, '#')
                    THEN if(contains(QID, '-'), array_to_string(string_split(QID, '-')[:-2], '-'), QID)
                ELSE replace(replace(replace(QID, '-Group', ''), '-Rank', ''), '-TEXT', '') END AS looped,
           replace(replace(looped, '-xyValues-x', ''), '-xyValues-y', '') AS unclicked
    FROM column_map_join
)
SELECT QRecode, QID, ResponseID, NumRespAnswer, TxtRespAnswer, SurveyID,
       if(contains(looped, '_QID'), unclicked[strpos(unclicked, '_QID') + 1:], looped) AS CQID
FROM keyed
