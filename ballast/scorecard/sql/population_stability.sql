WITH forms AS MATERIALIZED (
    SELECT CASE WHEN received >= DATE '2011-09-01' THEN date_trunc('quarter', received)::DATE END AS quarter,
        [stated_age, residence, employment, bureau_score, proven_income] AS numbers,
        [
            h.education, h.marital, nullif(ltrim(occupation, ' ')[:1], ''),
            if(job_code IN ('1B2', '2B3', '281'), job_code, nullif(ltrim(job_code, ' ')[:1], '')),
            nullif(ltrim(campaign, ' ')[:1], '')
        ] AS codes
    FROM applications JOIN ({{harmonize_applications}}) h USING (form_id)
    WHERE product = 'PL' AND received > DATE '2005-09-01'
), numbers AS (
    SELECT quarter, unnest(['stated_age', 'residence', 'employment', 'bureau_score', 'proven_income']) AS predictor,
        unnest(numbers) AS value
    FROM forms
), placed AS (
    SELECT *, count(value) FILTER (quarter IS NULL) OVER (PARTITION BY predictor) AS n,
        count(value) FILTER (quarter IS NULL) OVER (PARTITION BY predictor ORDER BY value)
            - count(value) FILTER (quarter IS NULL) OVER (PARTITION BY predictor, value) AS smaller
    FROM numbers
), binned AS (
    SELECT quarter, unnest(['education', 'marital', 'occupation', 'job_code', 'campaign']) AS predictor,
        unnest(codes) AS bin
    FROM forms
    UNION ALL
    SELECT quarter, predictor,
        CASE WHEN value IS NOT NULL THEN if(n = 0, 1, least(5, 1 + 5 * smaller // n))::VARCHAR END
    FROM placed
), shares AS (
    SELECT q.quarter, predictor, bin, count(*) - count(b.quarter) AS expected, count(b.quarter) AS actual,
        (expected + 0.5) / (SELECT nullif(count(*), 0) FROM forms WHERE quarter IS NULL) AS e,
        (actual + 0.5) / any_value(q.size) AS a
    FROM (SELECT quarter, count(*) AS size FROM forms WHERE quarter IS NOT NULL GROUP BY 1) q
    JOIN binned b ON b.quarter = q.quarter OR b.quarter IS NULL
    GROUP BY 1, 2, 3
)
SELECT quarter, predictor, bin, expected, actual, (a - e) * ln(a / e) AS contribution,
    sum((a - e) * ln(a / e)) OVER (PARTITION BY quarter, predictor) AS psi
FROM shares
