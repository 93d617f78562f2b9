-- The country, region and city of each staged location.
-- uses: stage_posts
SELECT location_clean,
    pieces[-1] AS country,
    if(len(pieces) >= 3, pieces[-2], NULL) AS region,
    if(len(pieces) >= 2, pieces[1], NULL) AS city
FROM (
    SELECT DISTINCT location_clean,
        [nullif(trim(piece, ' '), '') FOR piece IN string_split(location_clean, ',')] AS pieces
    FROM stage_posts
)
