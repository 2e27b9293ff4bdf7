SELECT 'CONSOLIDATED' AS reporting_level, * FROM $rows WHERE consolidated
UNION ALL SELECT 'SOLO', * FROM $rows WHERE solo
