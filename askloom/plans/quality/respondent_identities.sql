-- uses: respondent_facts
WITH RECURSIVE handles AS (
    SELECT SurveyID, ResponseID, SurveyID || '/' || ResponseID AS own_id, 'p' || panel_ref AS panel,
           'm' || email AS mail,
           coalesce(panel, mail, 'r' || own_id) AS handle
    FROM respondent_facts
), links AS (
    SELECT panel AS a, mail AS b FROM handles UNION SELECT mail, panel FROM handles
), reach AS (
    SELECT handle, handle AS other FROM handles
    UNION
    SELECT handle, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT SurveyID, ResponseID, min(own_id) OVER person AS person_id, count(*) OVER person AS person_responses,
       count(DISTINCT SurveyID) OVER person AS person_surveys
FROM handles JOIN (SELECT handle, min(other) AS first_handle FROM reach GROUP BY handle) USING (handle)
WINDOW person AS (PARTITION BY first_handle)
