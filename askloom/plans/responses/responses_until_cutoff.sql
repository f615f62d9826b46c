-- uses: responses_before_cutoff as kept_responses, responses_long
SELECT * FROM responses_long
