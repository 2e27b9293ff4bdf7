SELECT row_id, account_id, orig_portfolio, side, origin, exposure FROM ({{unsliced_june}})
