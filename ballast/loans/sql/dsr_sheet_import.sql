SELECT row_id, nullif(texts[1], 'na') AS account_no, nullif(texts[2], 'na') AS application_id,
    dates[3] AS entered, numbers[4] AS dsr,
    CASE WHEN regexp_full_match(texts[5], '[0-9]{1,4}') THEN texts[5]::INT END AS tenor,
    nullif(texts[6], 'na') AS grade
FROM ({{typed_cells}})
WHERE feed = 'DSR' AND line_no > 1 AND account_no NOT LIKE 'Note:%' AND entered <> DATE '1900-01-01'
