SELECT last_day(as_of) AS report_month, entity, count(*) AS row_count, sum(amount) AS amount, sum(rwa) AS rwa
FROM exposures
WHERE last_day(as_of) = DATE '2014-06-30' OR last_day(as_of) = DATE '2014-05-31' AND loaded_at < DATE '2014-06-03'
GROUP BY ALL
