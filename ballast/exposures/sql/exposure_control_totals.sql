WITH figures AS (
    SELECT last_day(as_of::DATE) AS report_month, entity, portfolio,
        len([v FOR v IN [orig_amount, amount, rwa] IF NOT abs(v) < 1e20]) AS invalid,
        [CASE WHEN abs(v) < 1e20 THEN v::VARCHAR::DECIMAL(38, 4) END FOR v IN [orig_amount, amount, rwa]] AS fixed
    FROM exposures WHERE as_of IS NOT NULL
)
SELECT report_month, entity, portfolio, count(*) AS row_count, sum(invalid)::BIGINT AS invalid,
    sum(fixed[1]) AS orig_amount, sum(fixed[2]) AS amount, sum(fixed[3]) AS rwa,
    count(fixed[1]) AS orig_amount_count, count(fixed[2]) AS amount_count, count(fixed[3]) AS rwa_count
FROM figures GROUP BY report_month, entity, portfolio
