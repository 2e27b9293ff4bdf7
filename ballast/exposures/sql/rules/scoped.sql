SELECT *,
    (entity = 'MAINLAND' AND regexp_full_match(portfolio, 'B1[0-7]')) IS TRUE AS deleted,
    (entity = 'PARENT' AND portfolio = 'VI' AND customer_name LIKE '%QUELVORA BANK%') IS TRUE AS elim_combined,
    (portfolio LIKE 'IV%' AND (
        entity = 'PARENT' AND regexp_matches(customer_name, 'QUELVORA (MAINLAND|FINANCE)')
        OR entity = 'FINANCE' AND customer_name LIKE '%QUELVORA%'
    )) IS TRUE AS elim_consolidated,
    NOT deleted AND NOT elim_combined AND NOT elim_consolidated AS consolidated,
    entity = 'PARENT' AND NOT deleted AND NOT elim_combined AS solo
FROM $rows
