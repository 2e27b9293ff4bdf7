SELECT form_id, a.application_id, received, result,
    coalesce(first_bad <= 12, false) AS bad, coalesce(first_indeterminate <= 12, false) AS indeterminate,
    CASE
        WHEN x.exclusion IS NOT NULL THEN 2
        WHEN result IN ('D', 'C') THEN 3
        WHEN presence = 'FORM_ONLY' THEN 4
        WHEN bad THEN NULL
        WHEN o.exclusion IS NOT NULL THEN 5
        WHEN indeterminate THEN 6
    END AS exclusion
FROM applications a
JOIN ({{harmonize_applications}}) USING (form_id)
JOIN ({{application_exclusions}}) x USING (form_id)
JOIN ({{outcome_rows($rows)}}) o USING (form_id)
WHERE product = 'PL' AND received > DATE '2005-09-01' AND received < DATE '2011-09-01'
