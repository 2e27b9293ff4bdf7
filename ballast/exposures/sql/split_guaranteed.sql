WITH lines AS (
    FROM ({{typed_cells}}) WHERE feed = 'GUARANTEE' AND line_no > 1
    QUALIFY row_number() OVER (PARTITION BY texts[1], texts[2], numbers[3] ORDER BY row_id) = 1
), matches AS (
    SELECT e.*, texts, numbers, l.row_id AS line_id
    FROM ({{june_slices}}) e
    LEFT JOIN lines l ON e.account_id = texts[1] AND e.orig_portfolio = texts[2] AND e.orig_rw = numbers[3]
), tranches AS (
    SELECT row_id, t AS tranche, account_id, texts[4 * t] AS portfolio,
        numbers[4 * t + 1] AS ccf, numbers[4 * t + 2] AS rw, numbers[4 * t + 3] AS amount
    FROM (FROM matches WHERE line_id IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY line_id)),
        (VALUES (1), (2), (3)) AS numbered(t)
)
SELECT row_id, 0 AS tranche, account_id, portfolio, ccf, rw, amount, rwa, line_id IS NOT NULL AS deleted FROM matches
UNION ALL
SELECT *, amount * rw / 100 * if(portfolio LIKE 'B%', ccf / 100, 1), false FROM tranches WHERE amount IS NOT NULL
