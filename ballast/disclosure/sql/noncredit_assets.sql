SELECT ['CELL', 'ROW', 'BAND', 'TOTAL'][1 + grouping(orig_rw, band)] AS grain, orig_portfolio, orig_rw, band,
    sum(rounded) AS amount
FROM ({{sheet_values}}) WHERE sheet = 'NONCREDIT'
GROUP BY CUBE ((orig_portfolio, orig_rw), band) HAVING count(*) > 0
