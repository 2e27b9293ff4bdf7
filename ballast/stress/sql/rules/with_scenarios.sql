-- Each row once per scenario. P and B map 'SEGMENT.KIND' to the scenario's and the base value of its programme.
WITH sheets AS (
    SELECT programme, scenario, map_from_entries(list((segment || '.' || kind, value))) AS vals
    FROM ({{scenario_parameters}}) WHERE segment IS NOT NULL AND kind IS NOT NULL GROUP BY ALL
)
SELECT r.*, s.scenario, own.vals AS P, base.vals AS B, CASE WHEN portfolio LIKE 'B%' THEN ccf / 100 ELSE 1 END AS k
FROM $rows r CROSS JOIN ({{scenario_names}}) s
LEFT JOIN sheets own ON own.programme = r.programme AND own.scenario = s.scenario
LEFT JOIN (FROM sheets WHERE scenario = 'base') base ON base.programme = r.programme
