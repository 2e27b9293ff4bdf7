WITH june AS ({{june_slices}}), obligors AS (
    SELECT CASE WHEN coalesce(trim(group_name, ' '), '') = '' THEN customer_name ELSE group_name END AS obligor,
        round(sum(amount), 2) AS amount
    FROM ({{scoped(june)}}) WHERE consolidated AND amount > 0 GROUP BY 1
)
SELECT *, row_number() OVER ranking AS position, sum(amount) OVER ranking / sum(amount) OVER () AS cumulative_share
FROM obligors WINDOW ranking AS (ORDER BY amount DESC, obligor NULLS FIRST)
