WITH lines AS (
    SELECT *, CASE feed WHEN 'LOAN' THEN 4 WHEN 'MM' THEN 12 ELSE 5 END AS header_line
    FROM ({{typed_cells}}) WHERE feed IN ('LOAN', 'MM', 'BILL', 'NOSTRO')
), headers AS (
    SELECT file_id, feed, [regexp_replace(lower(t), '[^a-z]', '', 'g') FOR t IN texts] AS titles
    FROM lines WHERE line_no = header_line
    QUALIFY row_number() OVER (PARTITION BY file_id, feed ORDER BY row_id) = 1
)
SELECT row_id, feed,
    texts[list_position(titles, 'dealno')] AS deal_no,
    texts[list_position(titles, 'code')] AS code,
    texts[list_position(titles, 'currency')] AS currency,
    texts[list_position(titles, 'customername')] AS customer_name,
    texts[list_position(titles, 'bankid')] AS bank_id,
    numbers[list_position(titles, 'principal')] AS principal,
    numbers[list_position(titles, 'interest')] AS interest,
    numbers[list_position(titles, 'amount')] AS amount,
    numbers[list_position(titles, 'ccf')] AS ccf,
    numbers[list_position(titles, 'rw')] AS rw,
    dates[list_position(titles, 'enddate')] AS end_date,
    dates[list_position(titles, 'duedate')] AS due_date
FROM lines JOIN headers USING (file_id, feed)
WHERE line_no > header_line AND currency IS NOT NULL
