-- uses: daily_marts
SELECT * EXCLUDE (with_changes) FROM daily_marts WHERE NOT with_changes
