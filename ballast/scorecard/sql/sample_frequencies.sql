SELECT exclusion, bad, count(*) AS forms, forms * 100 / sum(forms) OVER () AS percent,
    forms * 100 / sum(forms) OVER (PARTITION BY exclusion) AS percent_of_exclusion
FROM ({{label_sample}}) GROUP BY exclusion, bad
