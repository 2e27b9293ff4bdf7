WITH on_balance AS MATERIALIZED (
    FROM ({{fact_rows}}) WHERE portfolio IS NULL OR portfolio NOT LIKE 'B%'
), levels AS (
    {{by_level(on_balance)}}
)
SELECT reporting_level AS level,
    coalesce(CASE portfolio
        WHEN 'Ia' THEN list_position([0, 10], rw)
        WHEN 'Ib' THEN 2 + list_position([0, 10, 20, 50, 100, 150], rw)
        WHEN 'Ic' THEN 8 + list_position([0], rw)
        WHEN 'II4' THEN 9 + list_position([20, 50, 100, 150], rw)
        WHEN 'II5' THEN 13 + list_position([0, 10, 20, 50, 100, 150], rw)
        WHEN 'III' THEN 19 + list_position([0], rw)
        WHEN 'IV' THEN if(short_term, 24, 20) + list_position([20, 50, 100, 150], rw)
        WHEN 'V' THEN 28 + list_position([20, 50, 100, 150], rw)
        WHEN 'VI' THEN 32 + list_position([20, 50, 100, 150], rw)
        WHEN 'VII' THEN CASE rw WHEN 20 THEN 37 WHEN 50 THEN 38 WHEN 150 THEN 40 END
        WHEN 'X19c' THEN 38 + list_position([100], rw)
        WHEN 'VIII' THEN 40 + list_position([0, 100, 20], rw)
        WHEN 'VII16' THEN 48 + list_position([20, 10, 0], rw)
        WHEN 'VIIIa' THEN 51 + list_position([75], rw)
        WHEN 'VIIIb' THEN 52 + list_position([75], rw)
        WHEN 'IX' THEN 53 + list_position([35, 75, 100], rw)
        WHEN 'X19a' THEN 56 + list_position([100], rw)
        WHEN 'X19b' THEN 57 + list_position([100], rw)
        WHEN 'X19d' THEN 58 + list_position([100], rw)
        WHEN 'X19e' THEN 59 + list_position([100], rw)
        WHEN 'XI' THEN 60 + list_position([0, 10, 20, 50, 75, 100, 150], rw)
        WHEN 'XIII_22a' THEN 67 + list_position([1250], rw)
        WHEN 'VII_15b' THEN 68 + list_position([1250], rw)
        WHEN 'DUMMY' THEN 69 + list_position([100], rw)
        WHEN 'IIA_2a' THEN 70 + list_position([1250], rw)
    END, 99) AS line,
    portfolio, rw, sum(orig_amount) / 1000 AS orig_amount, sum(amount) / 1000 AS amount, sum(rwa) / 1000 AS rwa
FROM levels GROUP BY 1, 2, 3, 4
UNION ALL
SELECT reporting_level, 0, NULL, NULL, sum(orig_amount), sum(amount), sum(rwa) FROM levels GROUP BY 1
