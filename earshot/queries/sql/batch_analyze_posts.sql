-- uses: analyses
SELECT * EXCLUDE (kind, brands) FROM analyses WHERE kind = 'insights'
