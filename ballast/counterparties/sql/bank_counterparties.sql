WITH chosen AS (
    {{select_rating}}
), financial AS (
    SELECT row_id, rw, coalesce(b.notch, i.notch) AS found,
        CASE
            WHEN orig_portfolio IN ('IV', 'IV_Y') THEN 1
            WHEN orig_portfolio = 'V' THEN 2
            WHEN customer_subtype IN ('34', '35', '36') THEN 3
            WHEN industry LIKE '9%' THEN 4
            WHEN industry[:3] IN ('803', '804') THEN 5
        END AS category,
        (customer_id IN (SELECT customer_id FROM side_lists WHERE list_name = 'GROUP')) IS TRUE AS eliminated,
        coalesce(customer_id = '*' OR customer_id LIKE 'INT%', true) AS placeholder
    FROM ({{june_slices}})
    LEFT JOIN (FROM chosen WHERE kind = 'BOND') b ON b.subject_id = account_id
    LEFT JOIN (FROM chosen WHERE kind = 'ISSUER') i ON i.subject_id = customer_id
        AND i.currency_group = CASE WHEN currency[:2] IS NOT DISTINCT FROM country THEN 'LOC' ELSE 'FGN' END
    WHERE entity = 'PARENT'
), notched AS (
    SELECT row_id, category, eliminated, placeholder, found IS NULL AS unrated,
        coalesce(found, CASE rw WHEN 20 THEN 4 WHEN 50 THEN 10 WHEN 100 THEN 13 WHEN 150 THEN 17 END) AS notch
    FROM financial WHERE category IS NOT NULL
)
SELECT notched.*, nullif(symbol_a, '-') AS symbol FROM notched LEFT JOIN master_scale USING (notch)
