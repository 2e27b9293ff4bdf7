WITH history AS ({{kept_history}})
SELECT form_id, application_id, received, bad, f.* EXCLUDE (form_id)
FROM ({{labels(history)}}) JOIN ({{scorecard_features}}) f USING (form_id)
WHERE exclusion IS NULL AND coalesce(result, '') NOT IN ('C', 'I', 'D')
