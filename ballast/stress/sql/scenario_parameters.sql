WITH lines AS (
    SELECT * REPLACE (upper(segment) AS segment, CASE kind WHEN 'LOAN_GOWTH' THEN 'LOAN_GROWTH' ELSE kind END AS kind)
    FROM stress_parameters
    WHERE (effective_from IS NULL OR effective_from <= DATE '2014-06-30') AND effective_to >= DATE '2014-06-30'
)
SELECT programme, segment, kind,
    unnest(['base', 'mild', 'medium', 'severe']) AS scenario, unnest([base, mild, medium, severe]) AS value
FROM (FROM lines QUALIFY line_no = max(line_no) OVER (PARTITION BY programme, segment, kind))
