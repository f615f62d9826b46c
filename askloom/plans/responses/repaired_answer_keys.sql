-- uses: final_answers, question_objects, coded_options
WITH choices AS (
    FROM coded_options WHERE holder = 'Choices'
), answers AS (
    SELECT a.*, q.question, q.QID IS NOT NULL AS is_defined,
           regexp_extract(item, '^#([0-9]+)-[0-9]', 1) AS sub_id,
           regexp_extract(item, '^(#[0-9]+)?-([0-9]+)', 2) AS choice_id,
           EXISTS (FROM choices o WHERE o.SurveyID = a.SurveyID AND o.question_id = a.question_id) AS has_choices,
           c.cell
    FROM final_answers a
    LEFT JOIN (FROM response_cells WHERE NOT use_labels) c USING (SurveyID, ResponseID, QRecode)
    LEFT JOIN question_objects q ON q.SurveyID = a.SurveyID AND q.QID = a.question_id
    WHERE answered AND a.question_id IS NOT NULL
), pieces AS (
    SELECT *, unnest(if(item = '' AND has_choices AND cell IS NOT NULL, list_distinct(string_split(cell, ',')),
          [NULL])) AS piece
    FROM answers
), keyed AS (
    SELECT SurveyID, ResponseID, QRecode, question_id, TxtRespAnswer, CQID, coalesce(piece, cell) AS given_code,
           CASE WHEN sub_id != '' THEN
                     if(json_exists(question, format('$.AdditionalQuestions."{}".Choices."{}"', sub_id, choice_id)),
                        format('{}#{}-{}', question_id, sub_id, choice_id), NULL)
                WHEN is_defined AND NOT has_choices THEN question_id
                ELSE (SELECT o.question_id || '-' || option_id FROM choices o
                      WHERE o.SurveyID = p.SurveyID AND o.question_id = p.question_id
                        AND (option_id = choice_id OR code = piece)
                      ORDER BY option_text IS DISTINCT FROM TxtRespAnswer, written_at LIMIT 1) END AS repaired_key
    FROM pieces p
)
SELECT * EXCLUDE (given_code, repaired_key), given_code AS code,
       nullif(regexp_extract(repaired_key, '-(.*)', 1), '') AS option_id, repaired_key
FROM keyed
