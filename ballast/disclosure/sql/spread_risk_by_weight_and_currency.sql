SELECT sheet, layout, ['CELL', 'ROW', 'BAND', 'TOTAL'][1 + grouping(label, band)] AS grain, label, band,
    sum(rounded) AS amount
FROM (
    SELECT *, CASE
        WHEN layout = 'CURRENCY' THEN currency
        WHEN orig_rw >= 0 THEN ([w FOR w IN [0, 12, 20, 50, 75, 100, 425, 1250] IF orig_rw <= w])[1]::VARCHAR
    END AS label
    FROM ({{sheet_values}}), (VALUES ('CURRENCY'), ('WEIGHT')) AS layouts(layout)
    WHERE sheet IN ('ON', 'NONCREDIT', 'OFF_CCF')
)
GROUP BY sheet, layout, CUBE (label, band)
