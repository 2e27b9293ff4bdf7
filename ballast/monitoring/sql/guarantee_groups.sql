WITH RECURSIVE june AS ({{june_slices}}), links AS (
    SELECT DISTINCT unnest([guarantor_id, customer_id]) AS a, unnest([customer_id, guarantor_id]) AS b
    FROM collateral c JOIN june USING (account_id)
    WHERE c.collateral_type = 'COMPANY' AND guarantor_id <> '*' AND customer_id <> '*' AND guarantor_id <> customer_id
), reached(customer_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
), grouped AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY 1
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS members,
    coalesce(sum(amount) OVER (PARTITION BY group_id), 0) AS group_amount
FROM grouped LEFT JOIN (SELECT customer_id, sum(amount) AS amount FROM june GROUP BY 1) USING (customer_id)
