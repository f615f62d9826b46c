-- The tracker's two tables as export records, with the header that they lack.
WITH layout AS (
    SELECT ['ResponseID', 'start_date', 'end_date', 'finished', 'panel_ref', 'area', 'age_band', 'channel', 'device',
            'q1', 'q2_1', 'q2_2', 'q2_3', 'q2_4', 'q2_5', 'q2_6', 'q2_7', 'q2_8', 'q3', 'q4', 'q5'] AS names,
           ['', '', '', '', '', '', '', '', '', 'QID1', 'QID2-1', 'QID2-2', 'QID2-3', 'QID2-4', 'QID2-5', 'QID2-6',
            'QID2-7', 'QID2-8', 'QID3', 'QID4-TEXT', 'QID5-TEXT'] AS import_ids
)
SELECT 'tracker' AS SurveyID, unnest([true, false]) AS use_labels, 0 AS record_no, names AS cells FROM layout
UNION
SELECT 'tracker', true, 2, list_transform(import_ids, lambda id: '{"ImportId": "' || id || '"}') FROM layout
UNION
SELECT 'tracker', use_labels, 3,
       [response_id, start_date, end_date, finished, panel_ref, area, age_band, channel, device,
        q1, q2_1, q2_2, q2_3, q2_4, q2_5, q2_6, q2_7, q2_8, q3, q4, q5]
FROM (SELECT true AS use_labels, * FROM tracker_labels UNION ALL SELECT false, * FROM tracker_codes)
