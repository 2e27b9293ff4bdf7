WITH at_hooks AS (
    SELECT h.entity, h.portfolio, h.rwa, e.customer_name
    FROM ({{adjusted_history}}) h JOIN exposures e USING (row_id)
    WHERE h.report_month = DATE '2014-06-30' AND NOT h.deleted
), both_orders AS (
    SELECT true AS hooked, entity, portfolio, rwa FROM ({{scoped(at_hooks)}}) WHERE consolidated
    UNION ALL
    SELECT false, entity, portfolio, rwa FROM ({{fact_rows}}) WHERE source = 'SYSTEM' AND consolidated
)
SELECT entity, portfolio, count(*) FILTER (NOT hooked) AS slices_last, count(*) FILTER (hooked) AS slices_hooked,
    coalesce(sum(rwa::DECIMAL(38, 12)) FILTER (NOT hooked), 0)::DOUBLE AS rwa_last,
    coalesce(sum(rwa::DECIMAL(38, 12)) FILTER (hooked), 0)::DOUBLE AS rwa_hooked,
    coalesce(sum(if(hooked, rwa, -rwa)::DECIMAL(38, 12)), 0)::DOUBLE AS rwa_change
FROM both_orders GROUP BY entity, portfolio
