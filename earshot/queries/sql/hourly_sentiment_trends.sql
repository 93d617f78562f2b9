-- uses: hourly_marts
SELECT * EXCLUDE (origin) FROM hourly_marts WHERE origin = 'table'
