-- Each queue message with its JSON document and the reason to refuse it, if any.
SELECT *,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN coalesce(json_type(doc, '$.id'), 'NULL') = 'NULL' THEN 'missing_id'
        WHEN list_bool_or(flatten([
            [json_type(doc, '$.' || field) NOT IN ('NULL', 'VARCHAR') FOR field IN
                ['id', 'text', 'brand_mentioned', 'timestamp', 'user_id', 'location', 'platform',
                 'language', 'subreddit']],
            [json_type(doc, '$.' || field) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                OR try_cast(doc ->> field AS HUGEINT) > 9223372036854775807 FOR field IN
                ['user_followers', 'retweets', 'likes', 'replies', 'upvotes', 'downvotes',
                 'comments']],
            [json_type(tag) NOT IN ('NULL', 'VARCHAR') FOR tag IN json_extract(doc, '$.hashtags[*]')],
            [json_type(doc, '$.hashtags') NOT IN ('NULL', 'ARRAY'),
             json_type(doc, '$.verified_user') NOT IN ('NULL', 'BOOLEAN'),
             json_type(doc, '$.original_sentiment_score')
                NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'),
             (doc ->> 'timestamp') IS DISTINCT FROM
                strftime(try_cast(doc ->> 'timestamp' AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')]
        ])) THEN 'bad_field'
    END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM post_messages)
