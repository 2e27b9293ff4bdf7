SELECT row_id, report_month, orig_portfolio, portfolio, short_term, orig_rw, rw, rwa, deleted,
    nullif(array_to_string(matches, ' '), '') AS trail
FROM ({{adjusted_history}})
