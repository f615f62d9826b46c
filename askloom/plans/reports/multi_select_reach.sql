-- uses: answers_with_settings
WITH answers AS (
    FROM answers_with_settings WHERE QuestionType = 'MC' AND Selector = 'MAVR'
), marks AS (
    SELECT SurveyID, question_id, ResponseID, item[2:] AS choice
    FROM answers WHERE starts_with(item, '-') AND num_value = 1
    UNION
    SELECT SurveyID, question_id, ResponseID, unnest(string_split(cell, ','))
    FROM answers JOIN response_cells USING (SurveyID, ResponseID, QRecode)
    WHERE item = '' AND NOT use_labels
), ticks AS (
    SELECT SurveyID, question_id, choice, list(ResponseID) AS ticked_by
    FROM marks WHERE regexp_full_match(choice, '[0-9]+') GROUP BY ALL
), bases AS (
    SELECT SurveyID, question_id, len(list_distinct(flatten(list(ticked_by)))) AS base FROM ticks GROUP BY ALL
)
SELECT SurveyID, question_id, a.choice AS choice_a, b.choice AS choice_b,
       len(list_intersect(a.ticked_by, b.ticked_by)) AS ticked_both,
       len(list_distinct(a.ticked_by || b.ticked_by)) AS ticked_either,
       base, ticked_either / base AS reach
FROM ticks a JOIN ticks b USING (SurveyID, question_id) JOIN bases USING (SurveyID, question_id)
WHERE a.choice <= b.choice
