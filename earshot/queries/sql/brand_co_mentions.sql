-- uses: post_brands
SELECT a.brand AS brand_a, b.brand AS brand_b, count() AS shared_posts,
    a.posts AS posts_a, b.posts AS posts_b,
    count() / (a.posts + b.posts - count()) AS jaccard
FROM post_brands a JOIN post_brands b ON a.id = b.id AND a.brand < b.brand
GROUP BY a.brand, b.brand, a.posts, b.posts
