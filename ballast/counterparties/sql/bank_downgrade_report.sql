WITH losses AS MATERIALIZED (
    SELECT scenario, el, stressed_rwa, amount, customer_id, unrated,
        CASE WHEN coalesce(trim(group_name, ' '), '') = '' THEN customer_name ELSE group_name END AS name
    FROM ({{downgrade_loss}}) JOIN ({{bank_counterparties}}) USING (row_id) JOIN exposures USING (row_id)
), lines AS (
    SELECT 'GROUP' AS section, name AS label, * FROM losses
    UNION ALL SELECT 'RATING', CASE WHEN unrated THEN 'UNRATED' ELSE 'RATED' END, * FROM losses
    UNION ALL
    SELECT 'REVIEW', name, * FROM losses
    WHERE customer_id IN (SELECT customer_id FROM side_lists WHERE list_name = 'REVIEW')
), with_totals AS (
    SELECT false AS is_total, * FROM lines
    UNION ALL BY NAME SELECT true AS is_total, * EXCLUDE (label) FROM lines
    UNION ALL BY NAME SELECT true AS is_total, unnest(['GROUP', 'RATING', 'REVIEW']) AS section
)
SELECT section, is_total, label,
    coalesce(sum(amount) FILTER (scenario = 'floor'), 0) AS amount,
    coalesce(sum(stressed_rwa) FILTER (scenario = 'current'), 0) AS rwa_current,
    coalesce(sum(el) FILTER (scenario = 'current'), 0) AS el_current,
    coalesce(sum(stressed_rwa) FILTER (scenario = 'shift'), 0) AS rwa_shift,
    coalesce(sum(el) FILTER (scenario = 'shift'), 0) AS el_shift,
    coalesce(sum(stressed_rwa) FILTER (scenario = 'floor'), 0) AS rwa_floor,
    coalesce(sum(el) FILTER (scenario = 'floor'), 0) AS el_floor
FROM with_totals GROUP BY 1, 2, 3
