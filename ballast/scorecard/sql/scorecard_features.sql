WITH ratios AS (
    SELECT *,
        list_sum([instalments, revolving_used, revolving_past_due, outstanding, past_due, -other_income])
            / nullif(list_sum([greatest(declared_income, proven_income), -housing]), 0) AS raw_debt_ratio
    FROM applications WHERE product = 'PL' AND received > DATE '2005-09-01' AND received < DATE '2011-09-01'
)
SELECT form_id, stated_age, h.education, h.marital, residence, employment,
    nullif(ltrim(occupation, ' ')[:1], '') AS occupation,
    CASE WHEN job_code IN ('1B2', '2B3', '281') THEN job_code ELSE nullif(ltrim(job_code, ' ')[:1], '') END AS job_code,
    nullif(ltrim(campaign, ' ')[:1], '') AS campaign,
    bureau_score, proven_income, dti,
    CASE WHEN raw_debt_ratio > 0 THEN raw_debt_ratio END AS debt_ratio,
    nullif(revolving_limit / nullif(greatest(new_limit, requested), 0), 0) AS limit_ratio
FROM ratios JOIN ({{harmonize_applications}}) h USING (form_id) JOIN ({{debt_to_income}}) USING (form_id)
