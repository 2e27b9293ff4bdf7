-- Every cell of every sheet line, read as text, as a number and as a date.
SELECT row_id, file_id, feed, line_no,
    [nullif(trim(c, ' '), '') FOR c IN cells] AS texts,
    [
        CASE
            WHEN regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(n AS DOUBLE)
            WHEN regexp_full_match(n, '\([0-9]+(\.[0-9]+)?\)') THEN -try_cast(trim(n, '()') AS DOUBLE)
        END
        FOR n IN [replace(trim(c, ' '), ',', '') FOR c IN cells]
    ] AS numbers,
    [
        CASE
            WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND d >= '0001' THEN try_cast(d AS DATE)
            WHEN regexp_full_match(d, '[0-9]{1,5}') THEN DATE '1899-12-30' + try_cast(d AS INT)
        END
        FOR d IN [trim(c, ' ') FOR c IN cells]
    ] AS dates
FROM sheet_rows
