-- uses: last_takes as kept_responses, responses_long
SELECT SurveyID, ResponseID, QRecode, QID, CQID, NumRespAnswer, TxtRespAnswer,
       parts.loop_no, parts.question_id, parts.item,
       NumRespAnswer IS NOT NULL OR TxtRespAnswer IS NOT NULL AS answered,
       CASE WHEN regexp_full_match(NumRespAnswer, '-?[0-9]+(\.[0-9]+)?') THEN NumRespAnswer::DOUBLE END AS num_value
FROM (SELECT *,
             CASE WHEN regexp_matches(QID, '^([0-9]+_)?QID[0-9]')
                  THEN regexp_extract(QID, '(?s)^([0-9]*)_?(QID[0-9]+)(.*)', ['loop_no', 'question_id', 'item']) END
                      AS parts
      FROM responses_long)
WHERE ResponseID IS NOT NULL
