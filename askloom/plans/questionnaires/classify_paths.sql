-- uses: collapse_labels
SELECT * EXCLUDE (nested, is_id), ChoiceSetting IS NULL AS is_attribute, nested AND NOT is_id AS is_setting,
       nested AND is_id AS is_choice_setting, QPath = 'ChoiceOrder' AS is_choice_order
FROM (SELECT *, ChoiceSetting IS NOT NULL AND NOT (is_choice OR is_answer) AS nested,
             regexp_full_match(replace(ChoiceSetting, '-', ''), '[0-9]+') AS is_id
      FROM collapse_labels)
