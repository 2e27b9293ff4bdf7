WITH off_balance AS MATERIALIZED (
    SELECT portfolio, ccf, deleted, amount, rwa,
        NOT elim_combined AND NOT elim_consolidated AS consolidated, NOT elim_combined AND own_book AS solo
    FROM ({{fact_rows}}) WHERE regexp_full_match(portfolio, 'B[1-8]|B9[a-d]')
), levels AS (
    {{by_level(off_balance)}}
)
SELECT reporting_level AS level, 'DETAIL' AS grain, portfolio, ccf, deleted, sum(amount) AS amount, sum(rwa) AS rwa
FROM levels GROUP BY ALL
UNION ALL
SELECT reporting_level, 'PORTFOLIO', portfolio, NULL, NULL, sum(amount), sum(rwa)
FROM levels WHERE NOT deleted GROUP BY ALL
UNION ALL
SELECT reporting_level, 'TOTAL', NULL, NULL, NULL, sum(amount), sum(rwa) FROM levels WHERE NOT deleted GROUP BY ALL
