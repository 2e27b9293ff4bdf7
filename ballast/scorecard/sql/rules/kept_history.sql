SELECT * FROM (SELECT DISTINCT * FROM performance)
WHERE month_end <= DATE '2012-08-31' AND store IN ('ARCHIVE', 'LIVE')
    AND (kind = 'CARD' AND month_end >= DATE '2001-11-01' OR kind = 'LOAN' AND month_end >= DATE '2004-04-01')
QUALIFY store = min(store) OVER (PARTITION BY kind, last_day(month_end))
