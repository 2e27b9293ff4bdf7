WITH blocks AS (
    SELECT row_id, slot, level, texts[first + 1] AS customer_name,
        numbers[first + 2] AS n, numbers[first + 3] AS c, numbers[first + 4] AS p, numbers[first + 5] AS w,
        last_value(texts[first] IGNORE NULLS) OVER (PARTITION BY file_id, slot ORDER BY line_no, row_id) AS label
    FROM ({{typed_cells}}), (VALUES (1, 'COMBINED', 1), (2, 'CONSOLIDATION', 10)) AS sides(slot, level, first)
    WHERE feed = 'DERIVATIVE' AND line_no >= 10
)
SELECT row_id, slot, level, customer_name,
    CASE WHEN label LIKE 'B%' THEN label[:3] ELSE concat('B', label[:2]) END AS portfolio,
    CASE
        WHEN label LIKE 'B%' THEN CASE label[5:] WHEN '5 YEAR' THEN '5 YEARS' ELSE nullif(label[5:], '') END
        ELSE CASE label[3] WHEN 'a' THEN '1 YEAR' WHEN 'b' THEN '5 YEARS' WHEN 'c' THEN 'OVER 5YR' END
    END AS tenor,
    1000 * CASE portfolio WHEN 'B18' THEN c ELSE n END AS notional,
    1000 * CASE portfolio WHEN 'B18' THEN 0 ELSE c END AS current_exposure,
    1000 * CASE portfolio WHEN 'B18' THEN 0 ELSE p END AS potential_exposure,
    1000 * CASE portfolio WHEN 'B18' THEN p ELSE coalesce(c + p, c, p) END AS amount,
    1000 * w AS rwa
FROM blocks WHERE customer_name IS NOT NULL
