WITH lines AS (
    SELECT row_id, file_id, line_no, feed, [nullif(trim(c, ' '), '') FOR c IN cells] AS texts,
        CASE
            WHEN feed = 'LOAN' THEN 4
            WHEN feed = 'MM' THEN 12
            WHEN feed IN ('BILL', 'NOSTRO', 'LEDGER') THEN 5
            WHEN feed = 'DERIVATIVE' THEN 9
            ELSE 1
        END AS header_line
    FROM $rows
), headers AS (
    SELECT file_id, feed, [regexp_replace(lower(t), '[^a-z]', '', 'g') FOR t IN texts] AS titles
    FROM lines WHERE line_no = header_line
    QUALIFY row_number() OVER (PARTITION BY file_id, feed ORDER BY row_id) = 1
)
SELECT row_id, file_id, line_no, feed, CASE
    WHEN titles IS NULL THEN 'NO_HEADER'
    WHEN line_no <= header_line THEN 'HEADING'
    WHEN list_count(texts[len(titles) + 1:]) > 0 THEN 'EXTRA_CELLS'
    WHEN texts[1] LIKE 'Note:%' THEN 'FOOTNOTE'
    WHEN CASE
        WHEN feed IN ('LOAN', 'MM', 'BILL', 'NOSTRO')
            THEN texts[list_position(titles, 'currency')] || texts[list_position(titles, 'code')]
        WHEN feed = 'LEDGER' THEN texts[1] || texts[3]
        WHEN feed = 'DERIVATIVE' THEN coalesce(texts[2], texts[11])
        ELSE texts[1]
    END IS NULL THEN 'NO_KEY'
    WHEN feed = 'DSR' AND nullif(CASE
        WHEN regexp_full_match(texts[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND texts[3] >= '0001'
            THEN try_cast(texts[3] AS DATE)
        WHEN regexp_full_match(texts[3], '[0-9]{1,5}') THEN DATE '1899-12-30' + try_cast(texts[3] AS INT)
    END, DATE '1900-01-01') IS NULL THEN 'BAD_DATE'
    ELSE 'ACCEPTED'
END AS verdict
FROM lines LEFT JOIN headers USING (file_id, feed)
