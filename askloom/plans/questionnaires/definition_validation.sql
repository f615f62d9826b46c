-- uses: readable_definitions, question_objects, block_objects, flow_elements
WITH placed AS (
    SELECT SurveyID, e.value ->> 'QuestionID' AS QID FROM block_objects, json_each(elements) e WHERE QID IS NOT NULL
)
SELECT survey_id AS SurveyID, 'unreadable' AS issue, '' AS subject
FROM survey_definitions WHERE survey_id NOT IN (SELECT SurveyID FROM readable_definitions)
UNION
SELECT SurveyID, 'unplaced_question', QID FROM question_objects ANTI JOIN placed USING (SurveyID, QID)
UNION
SELECT SurveyID, 'repeated_question', QID FROM placed GROUP BY SurveyID, QID HAVING count(*) > 1
UNION
SELECT SurveyID, 'unknown_question', QID FROM placed ANTI JOIN question_objects USING (SurveyID, QID)
UNION
SELECT SurveyID, 'incomplete_block', block_key FROM block_objects
WHERE BlockID IS NULL OR BlockType IS NULL OR BlockDescription IS NULL
UNION
SELECT SurveyID, 'unknown_block', BlockID FROM flow_elements ANTI JOIN block_objects USING (SurveyID, BlockID)
WHERE BlockID IS NOT NULL
UNION
SELECT SurveyID, 'repeated_tag', question ->> 'DataExportTag' AS tag FROM question_objects
WHERE tag IS NOT NULL GROUP BY SurveyID, tag HAVING count(*) > 1
