SELECT coalesce(short_term, false) AS short_term, rw,
    count(*) FILTER (basis IS NOT NULL) AS rated, count(*) FILTER (basis IS NULL) AS unrated,
    avg(notch) FILTER (basis IS NOT NULL) AS mean_notch, ceil(mean_notch)::INT AS proxy_notch
FROM exposures JOIN ({{assign_ratings}}) USING (row_id)
WHERE portfolio IN ('IV', 'V')
GROUP BY 1, 2
