-- uses: daily_keyword_analysis
SELECT * EXCLUDE (analysis_type, summary) FROM daily_keyword_analysis
