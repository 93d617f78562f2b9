SELECT * FROM raw_social_posts WHERE (ingestion_date < DATE '2024-04-01') IS NOT TRUE
