SELECT form_id,
    0.04 * CASE
        WHEN 4 * revolving_limit <= 5 * revolving_used AND revolving_used <= revolving_limit THEN revolving_limit
        ELSE revolving_used
    END AS payment,
    list_sum([payment, instalments, housing, 0.04 * new_limit]) AS debt,
    debt * 100 / nullif(proven_income, 0) AS dti
FROM applications
