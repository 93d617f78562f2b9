WITH submitted AS (
    SELECT *, upper(trim(brand_name, ' ')) AS name_key
    FROM brand_feed
    WHERE length(trim(brand_name, ' ')) BETWEEN 1 AND 100
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY name_key)
)
SELECT m.brand_id, m.brand_name,
    coalesce(s.industry, m.industry) AS industry,
    coalesce(s.company_size, m.company_size) AS company_size,
    coalesce(s.headquarters_country, m.headquarters_country) AS headquarters_country,
    coalesce(s.is_active, m.is_active) AS is_active,
    if(coalesce(s.industry, m.industry) IS DISTINCT FROM m.industry
        OR coalesce(s.company_size, m.company_size) IS DISTINCT FROM m.company_size
        OR coalesce(s.headquarters_country, m.headquarters_country)
            IS DISTINCT FROM m.headquarters_country
        OR coalesce(s.is_active, m.is_active) IS DISTINCT FROM m.is_active,
        'updated', 'unchanged') AS merge_action
FROM brand_master m LEFT JOIN submitted s ON s.name_key = upper(trim(m.brand_name, ' '))
UNION ALL
SELECT (SELECT coalesce(max(brand_id), 0) FROM brand_master) + row_number() OVER (ORDER BY feed_id),
    trim(brand_name, ' '), industry, company_size, headquarters_country,
    coalesce(is_active, true), 'inserted'
FROM submitted
WHERE name_key NOT IN (SELECT upper(trim(brand_name, ' ')) FROM brand_master)
