WITH fixes AS (
    FROM ({{dsr_sheet_import}})
    QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY entered DESC, row_id DESC) = 1
), credit_lines AS (
    SELECT form_id, replace(replace(linked_account, '-', ''), ' ', '') AS linked FROM applications WHERE product = 'CL'
    QUALIFY row_number() OVER (PARTITION BY linked ORDER BY updated DESC NULLS LAST, form_id) = 1
), first_forms AS (
    SELECT application_id, min(form_id) AS form_id FROM applications GROUP BY 1
)
SELECT loan_id, coalesce(x.application_id, l.application_id) AS application_id,
    coalesce(
        x.dsr,
        CASE WHEN regexp_full_match(trim(dsr_text, ' '), '[0-9]+(\.[0-9]+)?') THEN trim(dsr_text, ' ')::DOUBLE END
    ) AS dsr,
    coalesce(x.tenor, form.tenor) AS tenor, coalesce(x.grade, form.grade) AS grade
FROM loans l
LEFT JOIN fixes x ON x.account_no = l.account_no
LEFT JOIN credit_lines c ON c.linked = l.account_no
LEFT JOIN first_forms f ON f.application_id = coalesce(x.application_id, l.application_id)
LEFT JOIN applications form ON form.form_id = coalesce(c.form_id, f.form_id)
WHERE book = 'RETAIL'
