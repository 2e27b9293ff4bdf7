WITH coded AS (
    SELECT *, string_split(code, '_')[1] AS portfolio, string_split(code, '_')[2:] AS later,
        code LIKE 'B%' AND feed <> 'NOSTRO' AS off_balance
    FROM ({{branch_sheet_import}}) WHERE code IS NOT NULL
), valued AS (
    SELECT * REPLACE (
        CASE WHEN feed = 'BILL' THEN rw WHEN regexp_full_match(later[-1], '[0-9]+') THEN later[-1]::DOUBLE END AS rw,
        CASE WHEN feed = 'LOAN' AND off_balance THEN coalesce(ccf, 1) ELSE ccf END AS ccf,
        CASE WHEN feed = 'BILL' THEN coalesce(amount, list_sum([principal, interest])) ELSE amount END AS amount
    ) FROM coded
)
SELECT row_id, 'BRANCH' AS entity, feed AS source_app, deal_no AS account_id, customer_name,
    bank_id AS issuing_bank_id, currency, portfolio,
    list_contains(later, 'Y') AS short_term, list_contains(later, 'RP') AS elim_consolidated, rw, ccf, amount,
    CASE WHEN off_balance THEN amount * rw / 100 * ccf / 100 ELSE amount * rw / 100 END AS rwa,
    greatest(end_date, due_date) AS maturity
FROM valued
