SELECT * FROM adjustment_rules
WHERE (effective_from IS NULL OR effective_from <= DATE '2014-06-30') AND effective_to >= DATE '2014-06-30'
