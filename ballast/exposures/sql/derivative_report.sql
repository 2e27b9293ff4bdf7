WITH fact AS MATERIALIZED ({{fact_rows}}),
levels AS ({{by_level(fact)}}),
derivatives AS (
    SELECT * REPLACE (CASE WHEN portfolio <> 'B18' THEN tenor END AS tenor)
    FROM levels WHERE regexp_full_match(portfolio, 'B1[0-8]')
)
SELECT reporting_level AS level, 'DETAIL' AS grain, portfolio, tenor, source, adjustment,
    sum(amount) AS amount, sum(rwa) AS rwa
FROM derivatives GROUP BY ALL
UNION ALL
SELECT reporting_level, 'TENOR', portfolio, tenor, NULL, NULL, sum(amount), sum(rwa) FROM derivatives GROUP BY ALL
UNION ALL
SELECT reporting_level, 'DERIVATIVES', NULL, NULL, NULL, NULL, sum(amount), sum(rwa) FROM derivatives GROUP BY ALL
UNION ALL
SELECT reporting_level, 'BOOK', NULL, NULL, NULL, NULL, sum(amount), sum(rwa) FROM levels GROUP BY ALL
