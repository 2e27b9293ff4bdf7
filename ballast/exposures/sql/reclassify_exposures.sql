SELECT row_id, orig_portfolio, portfolio, short_term, orig_rw, rw, rwa, adjustment FROM ({{reclassified(exposures)}})
