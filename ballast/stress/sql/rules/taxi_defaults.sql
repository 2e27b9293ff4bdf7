SELECT row_id, scenario, licence.licence_id, amount,
    (
        CASE scenario
            WHEN 'mild' THEN licence.dsr_mild WHEN 'medium' THEN licence.dsr_medium
            WHEN 'severe' THEN licence.dsr_severe
        END >= CASE licence.borrower_type WHEN 'INVESTOR' THEN 1.0 WHEN 'OWNER' THEN 0.7 END
    ) IS TRUE AS at_risk,
    at_risk AND md5('45|' || row_id || '|' || scenario) < '4' AS defaulted,
    CASE WHEN defaulted THEN if(scenario = 'severe', licence.unsecured_50, licence.unsecured_20) END AS ia,
    CASE WHEN defaulted THEN amount - ia ELSE amount END AS crm,
    CASE WHEN defaulted THEN 150 ELSE rw END AS stressed_rw,
    CASE WHEN defaulted THEN 1.5 * crm ELSE rwa END AS stressed_rwa
FROM $rows CROSS JOIN ({{scenario_names}})
