-- uses: action_items
SELECT run_date,
    row_number() OVER (PARTITION BY run_date ORDER BY post_seq) AS item_number,
    count() OVER (PARTITION BY run_date) AS item_count,
    post_id, left(text, 100) || '...' AS preview
FROM action_items
QUALIFY item_number <= 3
