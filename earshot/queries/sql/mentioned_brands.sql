-- uses: listed_items
SELECT item AS brand_name, count(DISTINCT post_seq) AS posts, min(run_date) AS first_run_date,
    upper(trim(item, ' ')) IN (SELECT upper(trim(brand_name, ' ')) FROM brand_master) AS in_master
FROM listed_items
WHERE sort = 'brand'
GROUP BY item
