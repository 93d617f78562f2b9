-- The raw table once the accepted queue messages have been added.
-- uses: ingest_post_messages
SELECT * FROM raw_social_posts UNION ALL SELECT * EXCLUDE (message_id) FROM ingest_post_messages
