WITH june AS MATERIALIZED ({{june_slices}}), corrected AS MATERIALIZED ({{reclassified(june)}}),
fact AS MATERIALIZED ({{fact_rows}}),
matched AS (FROM corrected WHERE adjustment IS NOT NULL),
-- The first rule to match a row meets it as the corrections left it.
ruled AS (
    FROM corrected c WHERE EXISTS (
        FROM ({{rules_in_force}}) r
        WHERE r.mode IN ('U', 'D') AND r.entity = c.entity
            AND (when_app IS NULL OR when_app = source_app) AND (when_portfolio IS NULL OR when_portfolio = portfolio)
            AND (when_currency IS NULL OR when_currency = currency) AND (when_rw IS NULL OR when_rw = rw)
    )
),
moves AS (
    SELECT 'WAREHOUSE' AS step, true AS enters, portfolio, amount, rwa FROM june
    UNION ALL SELECT 'RECLASSIFIED', false, portfolio, amount, rwa FROM june SEMI JOIN matched USING (row_id)
    UNION ALL SELECT 'RECLASSIFIED', true, portfolio, amount, rwa FROM matched
    UNION ALL SELECT 'ADJUSTED', false, portfolio, amount, rwa FROM ruled
    UNION ALL SELECT 'ADJUSTED', true, portfolio, amount, rwa FROM fact SEMI JOIN ruled USING (row_id)
    WHERE source = 'SYSTEM'
    UNION ALL SELECT source, true, portfolio, amount, rwa FROM fact WHERE source <> 'SYSTEM'
    UNION ALL SELECT 'DELETED', false, portfolio, amount, rwa FROM fact WHERE deleted
    UNION ALL SELECT 'ELIMINATED', false, portfolio, amount, rwa FROM fact WHERE NOT deleted AND NOT consolidated
)
SELECT step, portfolio, count(*) FILTER (enters) AS rows_in, count(*) FILTER (NOT enters) AS rows_out,
    coalesce(sum(amount) FILTER (enters), 0) AS amount_in, coalesce(sum(amount) FILTER (NOT enters), 0) AS amount_out,
    coalesce(sum(rwa) FILTER (enters), 0) AS rwa_in, coalesce(sum(rwa) FILTER (NOT enters), 0) AS rwa_out
FROM moves GROUP BY 1, 2
