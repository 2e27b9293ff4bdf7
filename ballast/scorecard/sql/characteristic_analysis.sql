WITH accepted AS MATERIALIZED (
    {{scorecard_sample}}
), numbers AS (
    SELECT bad, unnest(['stated_age', 'residence', 'employment', 'bureau_score', 'proven_income']) AS predictor,
        unnest([stated_age, residence, employment, bureau_score, proven_income]) AS value
    FROM accepted
), binned AS (
    SELECT bad, unnest(['education', 'marital', 'occupation', 'job_code', 'campaign']) AS predictor,
        unnest([education, marital, occupation, job_code, campaign]) AS bin
    FROM accepted
    UNION ALL
    SELECT bad, predictor, CASE WHEN value IS NOT NULL THEN (
        1 + 5 * (rank() OVER (PARTITION BY predictor ORDER BY value NULLS LAST) - 1)
            // count(value) OVER (PARTITION BY predictor)
    )::VARCHAR END
    FROM numbers
), shares AS (
    SELECT predictor, bin, count(*) FILTER (NOT bad) AS goods, count(*) FILTER (bad) AS bads,
        (goods + 0.5) / (SELECT nullif(count(*), 0) FROM accepted WHERE NOT bad) AS g,
        (bads + 0.5) / (SELECT nullif(count(*), 0) FROM accepted WHERE bad) AS b
    FROM binned GROUP BY 1, 2
)
SELECT predictor, bin, goods, bads, ln(g / b) AS woe, (g - b) * ln(g / b) AS information FROM shares
