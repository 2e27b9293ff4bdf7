SELECT line_no, rule_id, report_month, count(*) AS slices,
    count(*) FILTER (list_contains(matches, 'R' || line_no)) AS matched
FROM ({{adjusted_history}}) JOIN adjustment_rules USING (entity)
WHERE mode IN ('U', 'D') AND report_month BETWEEN coalesce(effective_from, report_month) AND effective_to
GROUP BY ALL
