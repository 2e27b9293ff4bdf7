SELECT sheet, ['CELL', 'ROW', 'BAND', 'TOTAL'][1 + grouping(sector, band)] AS grain, quality, sector, band,
    sum(rounded) AS amount
FROM ({{sheet_values}}) GROUP BY sheet, CUBE ((quality, sector), band)
