SELECT 'exposure_fact' AS job, 1 AS attempt, count(*) AS row_count FROM ({{exposure_fact}})
UNION ALL SELECT 'loan_fact', 1, count(*) FROM ({{loan_fact}})
UNION ALL SELECT 'npl_ratios', 2, count(*) FROM ({{npl_ratios}})
UNION ALL SELECT 'stress_test_mart', 2, count(*) FROM ({{stress_test_mart}})
UNION ALL SELECT 'bank_downgrade_report', 2, count(*) FROM ({{bank_downgrade_report}})
UNION ALL SELECT 'cva_disclosure', 2, count(*) FROM ({{cva_disclosure}})
UNION ALL SELECT 'spread_risk_fact', 2, count(*) FROM ({{spread_risk_fact}})
