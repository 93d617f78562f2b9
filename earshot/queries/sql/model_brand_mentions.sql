-- uses: analyses
SELECT post_seq, generate_subscripts(brands, 1) AS mention_number, source,
    unnest(brands, max_depth := 2)
FROM analyses
WHERE kind = 'brands'
