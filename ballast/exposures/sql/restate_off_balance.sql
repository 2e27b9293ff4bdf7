WITH lines AS (
    FROM ({{typed_cells}}) WHERE feed = 'RESTATEMENT' AND line_no > 1
    QUALIFY row_number() OVER (PARTITION BY texts[1], texts[2], numbers[3], numbers[4], numbers[5] ORDER BY row_id) = 1
), matches AS (
    SELECT e.*, numbers[6] AS new_amount, coalesce(numbers[7], e.rw) AS new_rw, l.row_id AS line_id
    FROM ({{june_slices}}) e
    LEFT JOIN lines l ON e.account_id = texts[1] AND e.portfolio = texts[2]
        AND e.ccf = numbers[3] AND e.orig_rw = numbers[4] AND e.rw = numbers[5]
)
SELECT row_id, false AS restated, account_id, portfolio, rw, amount, rwa, line_id IS NOT NULL AS deleted FROM matches
UNION ALL
SELECT row_id, true, account_id, portfolio, new_rw, new_amount, new_amount * new_rw * ccf / 10000, false
FROM matches WHERE line_id IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY line_id)
