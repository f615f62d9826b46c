-- uses: respondent_facts, careless_respondents, duplicate_submissions
SELECT SurveyID, ResponseID, coalesce(reasons[1], 'kept') AS disposition, reasons, answer_rows
FROM (
    SELECT SurveyID, ResponseID, answer_rows, list_filter([
        if(status = 'Preview', 'preview', NULL), if(status = 'Spam', 'spam', NULL),
        if(finished, NULL, 'unfinished'), if(questions_answered = 0, 'empty', NULL),
        if(kept_id != ResponseID, 'duplicate', NULL),
        if(is_speeder, 'speeder', NULL), if(is_straightliner, 'straightliner', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM respondent_facts
    JOIN (
        SELECT SurveyID, ResponseID, count(*) AS answer_rows,
               max(TxtRespAnswer) FILTER (QRecode = 'Status') AS status
        FROM final_answers GROUP BY ALL
    ) USING (SurveyID, ResponseID)
    LEFT JOIN careless_respondents USING (SurveyID, ResponseID)
    LEFT JOIN duplicate_submissions USING (SurveyID, ResponseID)
)
